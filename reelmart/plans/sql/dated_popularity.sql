SELECT ingestion_date, tconst AS movie_id, primary_title AS title, start_year AS year,
       average_rating * log10(nullif(num_votes, 0)) AS popularity_score, num_votes, genres
FROM {dated_movies} JOIN {dated_ratings} USING (ingestion_date, tconst)
