SELECT movie_id,
       CASE WHEN lenient_side.movie_id IS NULL THEN 'only_strict'
            WHEN strict_side.movie_id IS NULL THEN 'only_lenient'
            WHEN (score IS NULL) <> (popularity_score IS NULL)
                 OR abs(score - popularity_score) > 0.000001 THEN 'score' END AS difference,
       score AS strict_score, popularity_score AS lenient_score
FROM {rated_movies} AS strict_side
FULL JOIN {dated_popularity} AS lenient_side USING (ingestion_date, movie_id)
WHERE ingestion_date = (SELECT max(ingestion_date) FROM title_basics) AND difference IS NOT NULL
