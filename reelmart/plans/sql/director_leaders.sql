-- The score stored after a run is the one from the last run up to it that rated the movie.
WITH directed AS (
    SELECT ingestion_date, movie_id, person_name
    FROM {clean_cast_crew} JOIN {clean_movies} USING (ingestion_date, movie_id)
    WHERE role = 'director' AND person_name IS NOT NULL
), means AS (
    SELECT directed.ingestion_date, person_name AS director,
           (2 * sum((published_score * 100)::BIGINT) + count(published_score))
               // (2 * nullif(count(published_score), 0)) AS hundredths,
           count(DISTINCT directed.movie_id)::INTEGER AS movie_count
    FROM directed ASOF JOIN {rated_movies} AS stored
      ON directed.movie_id = stored.movie_id AND directed.ingestion_date >= stored.ingestion_date
    GROUP BY ALL
)
SELECT * FROM means
WHERE movie_count >= 3
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date ORDER BY hundredths DESC NULLS LAST, director
) <= 5
