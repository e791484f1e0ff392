-- A merged row has the values of its last run, and the dates of its first and last.
SELECT movie_id, title, average_rating, num_votes, published_score::DOUBLE AS popularity_score,
       min(ingestion_date) OVER runs AS dw_create_date,
       nullif(ingestion_date, dw_create_date) AS dw_update_date
FROM {rated_movies}
WINDOW runs AS (PARTITION BY movie_id)
QUALIFY ingestion_date = max(ingestion_date) OVER runs
