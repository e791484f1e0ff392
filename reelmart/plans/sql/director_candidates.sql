SELECT ingestion_date, person_id, person_name, avg(popularity_score) AS avg_popularity,
       count(*) AS movie_count
FROM {dated_cast_crew} JOIN {counted_movies} USING (ingestion_date, movie_id)
WHERE role = 'director'
GROUP BY ALL
