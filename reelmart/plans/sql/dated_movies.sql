SELECT ingestion_date, tconst, title_type, primary_title, original_title, is_adult,
       year AS start_year, end_year, runtime AS runtime_minutes,
       coalesce(genres, 'Unknown') AS genres
FROM (
    SELECT * FROM {title_cells}
    WHERE tconst IS NOT NULL AND coalesce(year, 0) >= 0 AND coalesce(runtime, 0) >= 0
    QUALIFY row_number() OVER (
        PARTITION BY ingestion_date, tconst
        ORDER BY list_count([title_type, primary_title, original_title, is_adult, end_year, genres])
                     + list_count([year, runtime]) DESC,
                 title_type NULLS LAST, primary_title NULLS LAST, original_title NULLS LAST,
                 is_adult NULLS LAST, year NULLS LAST, end_year NULLS LAST, runtime NULLS LAST,
                 genres NULLS LAST
    ) = 1
)
WHERE title_type = 'movie' AND year >= 2000
