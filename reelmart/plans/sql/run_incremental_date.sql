SELECT table_name, ingestion_date, count(*) AS row_count
FROM (
    SELECT 'movies' AS table_name, ingestion_date FROM {dated_movies}
    UNION ALL SELECT 'ratings', ingestion_date FROM {dated_ratings}
    UNION ALL SELECT 'principals', ingestion_date FROM {dated_principals}
    UNION ALL SELECT 'names', ingestion_date FROM {dated_names}
    UNION ALL SELECT 'cast_crew', ingestion_date FROM {dated_cast_crew}
    UNION ALL SELECT 'popularity', ingestion_date FROM {dated_popularity}
    UNION ALL SELECT 'top_by_genre', ingestion_date FROM {dated_top_by_genre}
    UNION ALL SELECT 'top_directors', ingestion_date FROM {dated_top_directors}
)
GROUP BY ALL
