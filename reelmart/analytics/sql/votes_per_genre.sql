-- read latest_rows as raw_rows
SELECT genre, list(num_votes ORDER BY num_votes) AS votes
FROM {rated_movies} JOIN {genre_items} USING (movie_id)
GROUP BY ALL
