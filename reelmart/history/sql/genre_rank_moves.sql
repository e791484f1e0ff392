WITH newer AS (
    SELECT ingestion_date, genre, movie_id, rank AS new_rank
    FROM {best_rated_by_genre} JOIN {title_dates} USING (ingestion_date)
    WHERE previous_date IS NOT NULL
), older AS (
    SELECT dates.ingestion_date, genre, movie_id, rank AS old_rank
    FROM {best_rated_by_genre} AS ranks JOIN {title_dates} AS dates
      ON ranks.ingestion_date = previous_date
)
SELECT ingestion_date, genre, movie_id, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down'
            ELSE 'same' END AS movement
FROM newer FULL JOIN older USING (ingestion_date, genre, movie_id)
