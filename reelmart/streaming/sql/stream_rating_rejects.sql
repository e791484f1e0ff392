SELECT ingestion_date, coalesce(nullif(split_part(faults, ',', 1), ''), 'clean') AS outcome,
       count(*) AS row_count
FROM {rating_faults}
GROUP BY ALL
