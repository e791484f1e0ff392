SELECT 'movie_popularity' AS table_name, '' AS genre, movie_id AS entry_key, title, average_rating,
       popularity_score AS score, num_votes::BIGINT AS amount, dw_create_date, dw_update_date
FROM {merge_movie_popularity}
UNION ALL
SELECT 'top_by_genre', genre, movie_id, title, NULL, popularity_score, num_votes,
       dw_create_date, dw_update_date
FROM {merge_top_by_genre}
UNION ALL
SELECT 'director_analytics', '', director, NULL, NULL, * EXCLUDE (director)
FROM {merge_director_analytics}
