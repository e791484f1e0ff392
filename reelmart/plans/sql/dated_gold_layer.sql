SELECT day AS ingestion_date,
       CASE WHEN day IN (SELECT ingestion_date FROM {dated_movies})
                 AND day IN (SELECT ingestion_date FROM {dated_ratings})
            THEN 'built' ELSE 'skipped' END AS status,
       (SELECT count(*) FROM {dated_popularity} WHERE ingestion_date = day) AS popularity_rows,
       (SELECT count(*) FROM {genre_candidates} WHERE ingestion_date = day) AS genre_candidates,
       (SELECT count(*) FROM {dated_top_by_genre} WHERE ingestion_date = day) AS top_by_genre_rows,
       (SELECT count(*) FROM {director_candidates} WHERE ingestion_date = day)
           AS director_candidates,
       (SELECT count(*) FROM {dated_top_directors} WHERE ingestion_date = day) AS top_director_rows
FROM (SELECT DISTINCT ingestion_date AS day FROM {raw_rows})
