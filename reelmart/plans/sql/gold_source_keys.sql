SELECT ingestion_date AS run_date, 'movie_popularity' AS table_name, '' AS genre,
       movie_id AS entry_key
FROM {rated_movies}
UNION ALL
SELECT ingestion_date, 'top_by_genre', genre, movie_id FROM {genre_leaders}
UNION ALL
SELECT ingestion_date, 'director_analytics', '', director FROM {director_leaders}
