-- read latest_rows as raw_rows
SELECT *, CASE WHEN genre_text IS NULL THEN 'null' ELSE 'token' END AS problem
FROM (
    SELECT 'movies' AS table_name, movie_id, genres AS genre_text FROM {clean_movies}
    UNION ALL
    SELECT 'top_rated_by_genre', movie_id, genre FROM {best_rated_by_genre}
)
WHERE genre_text IS NULL OR contains(genre_text, '\N')
