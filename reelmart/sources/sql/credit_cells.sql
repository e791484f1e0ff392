SELECT ingestion_date, dw_load_date, cell_1 AS tconst, cell_3 AS nconst,
       CASE WHEN cell_2 SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(cell_2 AS INTEGER) END AS ordering,
       cell_4 AS category, cell_5 AS job, cell_6 AS characters
FROM {raw_cells}
WHERE dataset = 'title_principals'
