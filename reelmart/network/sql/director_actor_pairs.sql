-- read latest_rows as raw_rows
SELECT d.person_id AS director_id, a.person_id AS actor_id, count(*) AS movie_count,
       min(d.year) AS first_year, max(d.year) AS last_year, avg(d.score) AS avg_popularity
FROM {rated_credits} AS d JOIN {clean_cast_crew} AS a USING (movie_id)
WHERE d.role = 'director' AND a.role IN ('actor', 'actress')
GROUP BY ALL
HAVING count(*) >= 3
