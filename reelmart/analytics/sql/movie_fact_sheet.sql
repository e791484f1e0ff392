-- read latest_rows as raw_rows
SELECT movie_id, title, year, average_rating, num_votes,
       average_rating * log10(nullif(num_votes, 0)) AS popularity_score,
       count(person_id) AS crew_size,
       count(*) FILTER (role IN ('actor', 'actress')) AS performer_count,
       string_agg(person_name, '; ' ORDER BY person_name) FILTER (role = 'director') AS directors
FROM {clean_movies}
LEFT JOIN {clean_ratings} USING (movie_id)
LEFT JOIN {clean_cast_crew} USING (movie_id)
GROUP BY ALL
