SELECT * EXCLUDE (dw_load_date)
FROM {credit_cells}
WHERE tconst IS NOT NULL AND nconst IS NOT NULL AND coalesce(ordering, 0) >= 0
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, tconst, nconst
    ORDER BY list_count([ordering::VARCHAR, category, job, characters]) DESC,
             ordering NULLS LAST, category NULLS LAST, job NULLS LAST, characters NULLS LAST
) = 1
