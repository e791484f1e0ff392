WITH decided AS (
    SELECT file_id, dataset, CASE
        WHEN dataset NOT IN (SELECT dataset FROM {dataset_layouts}) THEN 'ignored'
        WHEN EXISTS (
            SELECT 1 FROM landed_files AS earlier
            WHERE earlier.dataset = delivery.dataset
              AND earlier.modified_at >= delivery.modified_at
              AND (earlier.landed_at, earlier.file_id) < (delivery.landed_at, delivery.file_id)
        ) THEN 'skipped'
        ELSE 'loaded' END AS action
    FROM landed_files AS delivery
)
SELECT decided.*, CASE WHEN action = 'loaded' THEN coalesce(line_count, 0) ELSE 0 END AS rows_loaded
FROM decided
LEFT JOIN (SELECT file_id, count(*) AS line_count FROM {data_lines} GROUP BY ALL) USING (file_id)
