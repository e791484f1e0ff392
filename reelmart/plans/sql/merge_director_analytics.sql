SELECT director, hundredths::DOUBLE / 100 AS avg_popularity_score, movie_count,
       min(ingestion_date) OVER runs AS dw_create_date,
       nullif(ingestion_date, dw_create_date) AS dw_update_date
FROM {director_leaders}
WINDOW runs AS (PARTITION BY director)
QUALIFY ingestion_date = max(ingestion_date) OVER runs
