SELECT ingestion_date, lag(ingestion_date) OVER days AS previous_date,
       lead(ingestion_date) OVER days AS next_date
FROM (SELECT DISTINCT ingestion_date FROM title_ratings)
WINDOW days AS (ORDER BY ingestion_date)
