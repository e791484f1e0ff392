SELECT table_name, ingestion_date, rows_read, coalesce(row_count, 0) AS rows_written
FROM (SELECT dataset, ingestion_date, count(*) AS rows_read FROM {raw_rows} GROUP BY ALL)
JOIN (VALUES
    ('movies', 'title_basics'), ('ratings', 'title_ratings'), ('principals', 'title_principals'),
    ('names', 'name_basics'), ('cast_crew', 'title_principals')
) AS sources (table_name, dataset) USING (dataset)
LEFT JOIN {run_incremental_date} USING (table_name, ingestion_date)
