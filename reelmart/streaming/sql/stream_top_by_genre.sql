SELECT genre, movie_id, title, popularity_score, num_votes,
       row_number() OVER (PARTITION BY genre ORDER BY popularity_score DESC, movie_id)::INTEGER
           AS rank
FROM {stream_merge_popularity} JOIN {genre_items} AS items USING (movie_id)
WHERE num_votes >= 5000 AND items.ingestion_date = (SELECT max(ingestion_date) FROM title_basics)
QUALIFY rank <= 10
