-- read latest_rows as raw_rows
SELECT coalesce(role, '') AS role, count(*) AS credit_count,
       count(DISTINCT person_id) AS person_count, count(DISTINCT movie_id) AS title_count
FROM {clean_cast_crew}
GROUP BY ALL
