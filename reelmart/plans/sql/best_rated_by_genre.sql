SELECT ingestion_date, genre, movie_id, title, year, runtime_minutes, average_rating, num_votes,
       row_number() OVER (
           PARTITION BY ingestion_date, genre
           ORDER BY average_rating DESC, num_votes DESC, year DESC, movie_id
       )::INTEGER AS rank
FROM {rated_movies} JOIN {genre_items} USING (ingestion_date, movie_id)
QUALIFY rank <= 10
