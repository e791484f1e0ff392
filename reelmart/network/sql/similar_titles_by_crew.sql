-- read latest_rows as raw_rows
WITH crews AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM {credit_edges})
SELECT a.movie_id AS title_a, b.movie_id AS title_b, count(*)::INTEGER AS shared_people,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM crews AS a JOIN crews AS b ON a.person_id = b.person_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
HAVING shared_people >= 4 AND similarity >= 0.75
