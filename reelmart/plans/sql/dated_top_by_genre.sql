SELECT * FROM {genre_candidates}
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, genre
    ORDER BY round(popularity_score, 9) DESC NULLS LAST, movie_id
) <= 10
