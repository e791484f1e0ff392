SELECT ingestion_date, tconst AS movie_id, rating AS average_rating, votes AS num_votes
FROM {ranked_rating_rows}
WHERE place = 1 AND tconst IS NOT NULL AND rating BETWEEN 0 AND 10 AND votes >= 0
