-- read latest_rows as raw_rows
SELECT genre, role, count(*) AS credit_count, count(DISTINCT person_id) AS people
FROM {clean_cast_crew} JOIN {genre_items} USING (movie_id)
WHERE role IS NOT NULL
GROUP BY ALL
