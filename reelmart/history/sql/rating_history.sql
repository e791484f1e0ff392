WITH flagged AS (
    SELECT *, (lag(ingestion_date) OVER days = previous_date
               AND lag(average_rating) OVER days = average_rating
               AND lag(num_votes) OVER days = num_votes) IS NOT TRUE AS opens_version
    FROM {clean_ratings} JOIN {rating_dates} USING (ingestion_date)
    WINDOW days AS (PARTITION BY movie_id ORDER BY ingestion_date)
), versioned AS (
    SELECT *, max(ingestion_date) FILTER (opens_version)
                  OVER (PARTITION BY movie_id ORDER BY ingestion_date) AS valid_from
    FROM flagged
)
SELECT movie_id, valid_from, next_date AS valid_to, average_rating, num_votes
FROM versioned
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY movie_id, valid_from)
