SELECT newer.ingestion_date, newer.movie_id, previous_date, title,
       newer.num_votes - older.num_votes AS votes_gained,
       newer.average_rating * log10(nullif(newer.num_votes, 0))
           - older.average_rating * log10(nullif(older.num_votes, 0)) AS score_change,
       row_number() OVER (
           PARTITION BY newer.ingestion_date ORDER BY votes_gained DESC, newer.movie_id
       )::INTEGER AS rank
FROM {clean_ratings} AS newer
JOIN {rating_dates} USING (ingestion_date)
JOIN {newest_movies} USING (movie_id)
JOIN {clean_ratings} AS older
  ON older.movie_id = newer.movie_id AND older.ingestion_date = previous_date
WHERE votes_gained > 0
QUALIFY rank <= 10
