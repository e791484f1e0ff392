WITH credits AS (
    SELECT ingestion_date, tconst || chr(9) || nconst AS credit FROM {credit_cells}
)
SELECT ingestion_date, count(*) AS row_count, count(DISTINCT credit) AS in_dump,
       (SELECT count(DISTINCT credit) FROM credits AS earlier
        WHERE earlier.ingestion_date <= credits.ingestion_date) AS to_date
FROM credits
GROUP BY ingestion_date
