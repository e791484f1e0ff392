SELECT * FROM {clean_cast_crew} JOIN {rated_movies} USING (ingestion_date, movie_id)
