SELECT DISTINCT ingestion_date, tconst AS movie_id, nconst AS person_id,
       primary_name AS person_name, category AS role
FROM {credit_cells} JOIN {person_cells} USING (ingestion_date, nconst)
WHERE tconst IS NOT NULL AND primary_name IS NOT NULL
