-- read latest_rows as raw_rows
WITH labelled AS (
    SELECT movie_id, genre, score, count(*) OVER (PARTITION BY genre) AS genre_size
    FROM {rated_movies} JOIN {genre_items} USING (movie_id)
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
       count(*) * (SELECT count(DISTINCT movie_id) FROM labelled) / (a.genre_size * b.genre_size)
           AS lift,
       avg(a.score) AS avg_popularity
FROM labelled AS a JOIN labelled AS b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.genre_size, b.genre_size
