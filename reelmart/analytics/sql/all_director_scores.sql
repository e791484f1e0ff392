-- read latest_rows as raw_rows
SELECT person_id, person_name, avg(score) AS avg_popularity, count(*) AS movie_count
FROM {rated_credits}
WHERE role = 'director'
GROUP BY ALL
