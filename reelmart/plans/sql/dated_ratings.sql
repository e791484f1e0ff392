SELECT ingestion_date, tconst, rating AS average_rating, votes AS num_votes
FROM {rating_cells}
WHERE tconst IS NOT NULL AND coalesce(rating, 0) >= 0 AND coalesce(votes, 0) >= 0
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, tconst
    ORDER BY list_count([rating, votes]) DESC, rating NULLS LAST, votes NULLS LAST
) = 1
