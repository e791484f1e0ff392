-- Cells trimmed, with missing values as null.
SELECT dataset, ingestion_date, dw_load_date, cell_2 IS NULL AS second_is_stored_null,
       CASE WHEN trim(COLUMNS('cell_'), ' ') NOT IN ('', '\N', 'NULL')
            THEN trim(COLUMNS('cell_'), ' ') END
FROM {raw_rows}
