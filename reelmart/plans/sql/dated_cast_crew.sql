SELECT ingestion_date, tconst AS movie_id, nconst AS person_id, primary_name AS person_name,
       category AS role
FROM {dated_principals} JOIN {dated_names} USING (ingestion_date, nconst)
