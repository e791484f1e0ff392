SELECT ingestion_date, tconst AS movie_id, primary_title AS title, year,
       runtime AS runtime_minutes, genres
FROM {ranked_movie_rows}
WHERE place = 1 AND tconst IS NOT NULL AND year >= 2000 AND runtime > 0
  AND length(primary_title) <= 1000
