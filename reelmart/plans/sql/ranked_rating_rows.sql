-- Every rating row, with its place among the rows of its id.
SELECT *, row_number() OVER (
    PARTITION BY ingestion_date, tconst
    ORDER BY list_count([average_rating, num_votes]) DESC,
             average_rating NULLS LAST, num_votes NULLS LAST
) AS place
FROM {rating_cells}
