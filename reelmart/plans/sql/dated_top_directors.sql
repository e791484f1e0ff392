SELECT * FROM {director_candidates}
WHERE movie_count >= 3
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date ORDER BY round(avg_popularity, 9) DESC NULLS LAST, person_id
) <= 5
