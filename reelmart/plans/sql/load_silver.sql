-- read latest_rows as raw_rows
SELECT 'movies' AS table_name,
       (SELECT count(*) FROM {ranked_movie_rows}) AS staged_rows,
       (SELECT count(*) FROM {clean_movies}) AS clean_rows,
       (SELECT count(*) FROM {logged_problems} WHERE error_desc LIKE 'Invalid year%') AS bad_rows
UNION ALL
SELECT 'ratings',
       (SELECT count(*) FROM {rating_cells}),
       (SELECT count(*) FROM {clean_ratings}),
       (SELECT count(*) FROM {logged_problems} WHERE error_desc LIKE 'Invalid average%')
UNION ALL
SELECT 'cast_crew',
       (SELECT count(*) FROM {credit_cells} LEFT JOIN {person_cells} USING (nconst)),
       (SELECT count(*) FROM {clean_cast_crew}),
       (SELECT count(*) FROM {logged_problems} WHERE error_desc LIKE 'Unmatched%')
