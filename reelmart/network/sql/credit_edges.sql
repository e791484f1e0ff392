-- read latest_rows as raw_rows
SELECT DISTINCT tconst AS movie_id, nconst AS person_id
FROM {credit_cells}
WHERE tconst IS NOT NULL AND nconst IS NOT NULL
