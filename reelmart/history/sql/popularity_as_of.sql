SELECT ratings.ingestion_date AS rating_date, ratings.movie_id,
       dates.ingestion_date AS catalogue_date, title, num_votes,
       average_rating * log10(nullif(num_votes, 0)) AS popularity_score
FROM {clean_ratings} AS ratings
ASOF JOIN {title_dates} AS dates ON ratings.ingestion_date >= dates.ingestion_date
JOIN {clean_movies} AS movies
  ON movies.ingestion_date = dates.ingestion_date AND movies.movie_id = ratings.movie_id
