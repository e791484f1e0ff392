SELECT * FROM (
    SELECT ingestion_date, tconst AS movie_id, nconst AS person_id, primary_name AS person_name,
           category AS role
    FROM {credit_cells} JOIN {person_cells} USING (ingestion_date, nconst)
    WHERE tconst IS NOT NULL AND NOT name_is_stored_null
    QUALIFY row_number() OVER (
        PARTITION BY ingestion_date, tconst, nconst
        ORDER BY list_count([primary_name, category]) DESC,
                 ordering NULLS LAST, category NULLS LAST, primary_name NULLS LAST
    ) = 1
)
WHERE coalesce(length(person_name), 0) <= 500
