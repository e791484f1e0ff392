-- read latest_rows as raw_rows
SELECT movie_id, person_id, role AS kept_role
FROM {clean_cast_crew}
SEMI JOIN {rated_movies} USING (movie_id)
SEMI JOIN {credit_cells} ON tconst = movie_id AND nconst = person_id AND category = 'director'
WHERE role <> 'director' AND person_name IS NOT NULL
