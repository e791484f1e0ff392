-- All rows of the four raw tables, with their source columns numbered.
SELECT 'title_basics' AS dataset, ingestion_date, dw_load_date,
       tconst AS cell_1, title_type AS cell_2, primary_title AS cell_3, original_title AS cell_4,
       is_adult AS cell_5, start_year AS cell_6, end_year AS cell_7, runtime_minutes AS cell_8,
       genres AS cell_9
FROM title_basics
UNION ALL
SELECT 'title_ratings', ingestion_date, dw_load_date,
       tconst, average_rating, num_votes, NULL, NULL, NULL, NULL, NULL, NULL
FROM title_ratings
UNION ALL
SELECT 'title_principals', ingestion_date, dw_load_date,
       tconst, ordering, nconst, category, job, characters, NULL, NULL, NULL
FROM title_principals
UNION ALL
SELECT 'name_basics', ingestion_date, dw_load_date,
       nconst, primary_name, birth_year, death_year, primary_profession, known_for_titles,
       NULL, NULL, NULL
FROM name_basics
