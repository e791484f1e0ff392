SELECT ingestion_date, tconst, primary_title, start_year, runtime_minutes, genres,
       count(*) OVER (PARTITION BY ingestion_date, tconst) AS rows_seen
FROM {ranked_movie_rows}
WHERE tconst IS NOT NULL
QUALIFY place = 1
