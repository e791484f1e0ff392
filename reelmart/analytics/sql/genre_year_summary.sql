-- read latest_rows as raw_rows
WITH labelled AS (
    SELECT movie_id, coalesce(genre, 'Unknown') AS genre, year
    FROM {rated_movies} LEFT JOIN {genre_items} USING (movie_id)
), memberships AS (
    SELECT movie_id, 'genre_year' AS level, genre, year FROM labelled
    UNION SELECT movie_id, 'genre', genre, 0 FROM labelled
    UNION SELECT movie_id, 'year', '', year FROM labelled
    UNION SELECT movie_id, 'total', '', 0 FROM labelled
)
SELECT level, genre, memberships.year, count(*) AS movie_count,
       sum(num_votes)::BIGINT AS total_votes, avg(average_rating) AS avg_rating,
       avg(score) AS avg_popularity
FROM memberships JOIN {rated_movies} USING (movie_id)
GROUP BY ALL
