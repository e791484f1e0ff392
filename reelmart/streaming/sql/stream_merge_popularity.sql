SELECT movie_id, title, rating AS average_rating, votes AS num_votes,
       round((rating * log10(nullif(votes, 0)))::DECIMAL(18, 13), 2)::DOUBLE AS popularity_score,
       ingestion_date
FROM {rating_cells} JOIN {newest_movies} ON tconst = movie_id
WHERE rating BETWEEN 0 AND 10 AND votes >= 0
QUALIFY row_number() OVER (
    PARTITION BY movie_id ORDER BY ingestion_date DESC, dw_load_date DESC, votes DESC, rating DESC
) = 1
