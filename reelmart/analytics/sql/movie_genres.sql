-- read latest_rows as raw_rows
SELECT movie_id, genre,
       row_number() OVER (PARTITION BY movie_id ORDER BY first_place)::INTEGER AS genre_position,
       occurrences::INTEGER AS occurrences
FROM {genre_items}
