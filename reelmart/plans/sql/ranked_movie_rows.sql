-- Every staged movie row, with its place among the rows of its id.
SELECT *, row_number() OVER (
    PARTITION BY ingestion_date, tconst
    ORDER BY list_count([primary_title, start_year, runtime_minutes, genres]) DESC,
             primary_title NULLS LAST, start_year NULLS LAST, runtime_minutes NULLS LAST,
             genres NULLS LAST
) AS place
FROM {title_cells}
WHERE title_type = 'movie'
