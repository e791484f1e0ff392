-- read latest_rows as raw_rows
SELECT tconst AS movie_id, nconst AS person_id,
       CASE WHEN length(min(primary_name)) <= 500 THEN min(primary_name) END AS person_name,
       category AS role
FROM {credit_cells} LEFT JOIN {person_cells} USING (nconst)
WHERE tconst IS NOT NULL AND nconst IS NOT NULL
GROUP BY tconst, nconst, category
