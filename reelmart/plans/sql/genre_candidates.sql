SELECT DISTINCT ingestion_date, trim(piece, ' ') AS genre, * EXCLUDE (ingestion_date, piece)
FROM (SELECT *, unnest(string_split(genres, ',')) AS piece FROM {dated_popularity})
WHERE num_votes >= 5000 AND genre NOT IN ('', '\N', 'NULL')
