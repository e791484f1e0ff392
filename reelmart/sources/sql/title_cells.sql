SELECT ingestion_date, cell_1 AS tconst, cell_2 AS title_type, cell_3 AS primary_title,
       cell_4 AS original_title, cell_5 AS is_adult, cell_6 AS start_year, cell_7 AS end_year,
       cell_8 AS runtime_minutes, cell_9 AS genres,
       CASE WHEN cell_6 SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(cell_6 AS INTEGER) END AS year,
       CASE WHEN cell_8 SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(cell_8 AS INTEGER) END AS runtime
FROM {raw_cells}
WHERE dataset = 'title_basics'
