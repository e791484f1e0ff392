WITH newer AS (
    SELECT movies.* FROM {clean_movies} AS movies JOIN {title_dates} USING (ingestion_date)
    WHERE previous_date IS NOT NULL
), older AS (
    SELECT movies.* REPLACE (dates.ingestion_date AS ingestion_date)
    FROM {clean_movies} AS movies JOIN {title_dates} AS dates
      ON movies.ingestion_date = previous_date
)
SELECT ingestion_date, movie_id,
       CASE WHEN older.movie_id IS NULL THEN 'added' WHEN newer.movie_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN older.title <> newer.title THEN 'title' END,
           CASE WHEN older.year <> newer.year THEN 'year' END,
           CASE WHEN older.runtime_minutes <> newer.runtime_minutes THEN 'runtime_minutes' END,
           CASE WHEN older.genres IS DISTINCT FROM newer.genres THEN 'genres' END
       ) END AS changed_columns,
       coalesce(newer.title, older.title) AS title
FROM newer FULL JOIN older USING (ingestion_date, movie_id)
WHERE changed_columns IS DISTINCT FROM ''
