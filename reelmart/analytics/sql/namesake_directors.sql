-- read latest_rows as raw_rows
SELECT DISTINCT person_id, person_name,
       count(DISTINCT person_id) OVER (PARTITION BY person_name) AS namesake_count,
       count(*) OVER (PARTITION BY person_id) AS movie_count,
       count(DISTINCT movie_id) OVER (PARTITION BY person_name) AS merged_movie_count
FROM {rated_credits}
WHERE role = 'director' AND person_name IS NOT NULL
QUALIFY namesake_count > 1
