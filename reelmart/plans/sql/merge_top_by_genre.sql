SELECT genre, movie_id, title, published_score::DOUBLE AS popularity_score, num_votes,
       min(ingestion_date) OVER runs AS dw_create_date,
       nullif(ingestion_date, dw_create_date) AS dw_update_date
FROM {genre_leaders}
WINDOW runs AS (PARTITION BY genre, movie_id)
QUALIFY ingestion_date = max(ingestion_date) OVER runs
