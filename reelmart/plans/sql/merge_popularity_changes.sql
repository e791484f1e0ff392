SELECT ingestion_date AS run_date, movie_id,
       CASE WHEN row_number() OVER runs = 1 THEN 'insert' ELSE 'update' END AS action,
       lag(published_score::DOUBLE) OVER runs AS old_score, published_score::DOUBLE AS new_score,
       lag(num_votes) OVER runs AS old_votes, num_votes AS new_votes
FROM {rated_movies}
WINDOW runs AS (PARTITION BY movie_id ORDER BY ingestion_date)
QUALIFY title IS DISTINCT FROM lag(title) OVER runs
     OR average_rating <> lag(average_rating) OVER runs
     OR old_votes <> new_votes
