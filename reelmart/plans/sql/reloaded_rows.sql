-- The current bronze tables at the end of each day on which something landed.
WITH newest AS (
    SELECT days.landed_on AS ingestion_date, dataset, file_id
    FROM (SELECT DISTINCT landed_on FROM {dated_files}) AS days
    JOIN {accepted_files} AS files ON files.landed_on <= days.landed_on
    QUALIFY row_number() OVER (
        PARTITION BY days.landed_on, dataset ORDER BY modified_at DESC, landed_at, file_id
    ) = 1
)
SELECT dataset, ingestion_date, NULL::TIMESTAMP AS dw_load_date, COLUMNS('cell_')
FROM {token_filled_lines} JOIN newest USING (file_id)
