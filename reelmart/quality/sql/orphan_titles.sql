-- read latest_rows as raw_rows
SELECT tconst, coalesce(rating_rows, 0) AS rating_rows, coalesce(credit_rows, 0) AS credit_rows
FROM (SELECT tconst, count(*) AS rating_rows FROM {rating_cells} GROUP BY ALL)
FULL JOIN (SELECT tconst, count(*) AS credit_rows FROM {credit_cells} GROUP BY ALL) USING (tconst)
WHERE tconst IS NOT NULL
  AND tconst NOT IN (SELECT tconst FROM {title_cells} WHERE tconst IS NOT NULL)
