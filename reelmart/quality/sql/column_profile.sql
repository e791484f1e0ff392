WITH stored AS (
    SELECT dataset, ingestion_date, unnest(column_names) AS column_name,
           unnest([cell_1, cell_2, cell_3, cell_4, cell_5, cell_6, cell_7, cell_8, cell_9][1:width])
               AS content
    FROM {raw_rows} JOIN {dataset_layouts} USING (dataset)
), judged AS (
    SELECT *, trim(content, ' ') AS trimmed, trimmed NOT IN ('', '\N', 'NULL') AS present
    FROM stored
)
SELECT dataset, ingestion_date, column_name, count(*) AS row_count,
       count(*) FILTER (content IS NULL) AS null_count,
       count(*) FILTER (trimmed IN ('\N', 'NULL')) AS token_count,
       count(*) FILTER (trimmed = '') AS blank_count,
       count(*) FILTER (present AND trimmed <> content) AS padded_count,
       count(DISTINCT trimmed) FILTER (present) AS distinct_count,
       max(length(trimmed)::INTEGER) FILTER (present) AS max_length
FROM judged
GROUP BY ALL
