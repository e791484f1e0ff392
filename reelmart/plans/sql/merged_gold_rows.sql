SELECT 'movie_popularity' AS table_name, '' AS genre, movie_id AS entry_key,
       popularity_score AS score, num_votes::BIGINT AS amount, dw_create_date, dw_update_date
FROM {merge_movie_popularity}
UNION ALL
SELECT 'top_by_genre', genre, movie_id, popularity_score, num_votes, dw_create_date, dw_update_date
FROM {merge_top_by_genre}
UNION ALL
SELECT 'director_analytics', '', * FROM {merge_director_analytics}
