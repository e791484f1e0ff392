WITH counted (dataset, rule, ingestion_date, filled) AS (
    SELECT 'title_basics', 'strict', ingestion_date,
           list_count([primary_title, start_year, runtime_minutes, genres])
    FROM {title_cells} WHERE tconst IS NOT NULL AND title_type = 'movie'
    UNION ALL
    SELECT 'title_basics', 'lenient', ingestion_date,
           list_count([title_type, primary_title, original_title, is_adult, end_year, genres])
               + list_count([year, runtime])
    FROM {title_cells}
    WHERE tconst IS NOT NULL AND coalesce(year, 0) >= 0 AND coalesce(runtime, 0) >= 0
    UNION ALL
    SELECT 'title_ratings', 'strict', ingestion_date, list_count([average_rating, num_votes])
    FROM {rating_cells} WHERE tconst IS NOT NULL
    UNION ALL
    SELECT 'title_ratings', 'lenient', ingestion_date, list_count([rating, votes])
    FROM {rating_cells}
    WHERE tconst IS NOT NULL AND coalesce(rating, 0) >= 0 AND coalesce(votes, 0) >= 0
    UNION ALL
    SELECT 'title_principals', 'strict', ingestion_date, list_count([category])
    FROM {credit_cells} WHERE tconst IS NOT NULL AND nconst IS NOT NULL
    UNION ALL
    SELECT 'title_principals', 'lenient', ingestion_date,
           list_count([ordering::VARCHAR, category, job, characters])
    FROM {credit_cells}
    WHERE tconst IS NOT NULL AND nconst IS NOT NULL AND coalesce(ordering, 0) >= 0
    UNION ALL
    SELECT 'name_basics', 'strict', ingestion_date, list_count([primary_name])
    FROM {person_cells} WHERE nconst IS NOT NULL AND NOT name_is_stored_null
    UNION ALL
    SELECT 'name_basics', 'lenient', ingestion_date,
           list_count([primary_name, birth_year, death_year, primary_profession, known_for_titles])
    FROM {person_cells} WHERE nconst IS NOT NULL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY dataset, rule, ingestion_date) AS share
FROM (
    SELECT dataset, rule, ingestion_date, filled::INTEGER AS filled_cells, count(*) AS row_count
    FROM counted
    GROUP BY ALL
)
