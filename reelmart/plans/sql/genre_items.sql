SELECT ingestion_date, movie_id, trim(piece, ' ') AS genre, min(place) AS first_place,
       count(*) AS occurrences
FROM (
    SELECT *, unnest(string_split(genres, ',')) AS piece,
           generate_subscripts(string_split(genres, ','), 1) AS place
    FROM {clean_movies}
)
WHERE genre NOT IN ('', '\N', 'NULL')
GROUP BY ALL
