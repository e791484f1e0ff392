SELECT ingestion_date, tconst AS error_row, 'Duplicate movie_id detected' AS error_desc
FROM {ranked_movie_rows}
WHERE tconst IS NOT NULL AND place = 2
UNION ALL
SELECT ingestion_date, tconst, 'Invalid year or runtime (including 0 or negative), or title length'
FROM {ranked_movie_rows}
WHERE year IS NULL OR year < 2000 OR runtime < 1
   OR primary_title IS NULL OR length(primary_title) > 1000
UNION ALL
SELECT ingestion_date, tconst, 'Invalid average_rating or num_votes'
FROM {rating_cells}
WHERE rating IS NULL OR rating NOT BETWEEN 0 AND 10 OR votes < 0
UNION ALL
SELECT ingestion_date, nconst, 'Unmatched nconst in name_basics'
FROM {credit_cells} LEFT JOIN {person_cells} USING (ingestion_date, nconst)
WHERE name_is_stored_null IS NOT FALSE
