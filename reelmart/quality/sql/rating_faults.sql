SELECT *, concat_ws(',',
    CASE WHEN tconst IS NULL THEN 'missing_id' END,
    CASE WHEN rating IS NULL THEN 'bad_rating'
         WHEN rating NOT BETWEEN 0 AND 10 THEN 'rating_out_of_range' END,
    CASE WHEN votes IS NULL THEN 'bad_votes' WHEN votes < 0 THEN 'negative_votes' END
) AS faults
FROM {ranked_rating_rows}
