-- Publishing goes through a decimal, so that an exact half is not lost to binary fractions.
SELECT *, average_rating * log10(nullif(num_votes, 0)) AS score,
       round(score::DECIMAL(18, 13), 2) AS published_score
FROM {clean_movies} JOIN {clean_ratings} USING (ingestion_date, movie_id)
