SELECT * FROM {rated_movies} JOIN {genre_items} USING (ingestion_date, movie_id)
WHERE num_votes >= 5000
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, genre ORDER BY published_score DESC, movie_id
) <= 10
