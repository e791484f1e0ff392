-- read latest_rows as raw_rows
SELECT tconst AS movie_id, average_rating, num_votes,
       concat_ws(',',
           nullif(faults, ''), CASE WHEN tconst IS NOT NULL AND place > 1 THEN 'duplicate' END
       ) AS reasons
FROM {rating_faults}
WHERE reasons <> ''
