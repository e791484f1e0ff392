-- read latest_rows as raw_rows
SELECT role, person_id, person_name, avg(score) AS avg_popularity, count(*) AS movie_count,
       row_number() OVER (
           PARTITION BY role ORDER BY round(avg(score), 9) DESC NULLS LAST, person_id
       )::INTEGER AS rank
FROM {rated_credits}
WHERE role IS NOT NULL
GROUP BY role, person_id, person_name
HAVING count(*) >= 3
QUALIFY rank <= 5
