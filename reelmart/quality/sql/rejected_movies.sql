-- read latest_rows as raw_rows
SELECT tconst AS movie_id, primary_title AS title, start_year, runtime_minutes, genres,
       concat_ws(',',
           CASE WHEN tconst IS NULL THEN 'missing_id' END,
           CASE WHEN year IS NULL THEN 'bad_year' WHEN year < 2000 THEN 'before_2000' END,
           CASE WHEN runtime IS NULL OR runtime < 1 THEN 'bad_runtime' END,
           CASE WHEN primary_title IS NULL OR length(primary_title) > 1000 THEN 'bad_title' END,
           CASE WHEN tconst IS NOT NULL AND place > 1 THEN 'duplicate' END
       ) AS reasons
FROM {ranked_movie_rows}
WHERE reasons <> ''
