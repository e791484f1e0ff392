SELECT * EXCLUDE (name_is_stored_null)
FROM {person_cells}
WHERE nconst IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, nconst
    ORDER BY list_count([primary_name, birth_year, death_year, primary_profession,
                         known_for_titles]) DESC,
             primary_name NULLS LAST, birth_year NULLS LAST, death_year NULLS LAST,
             primary_profession NULLS LAST, known_for_titles NULLS LAST
) = 1
