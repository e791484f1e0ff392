-- read latest_rows as raw_rows
SELECT person_id, year,
       count(*) OVER one_year AS movie_count, avg(score) OVER one_year AS avg_popularity,
       count(*) OVER career AS career_movies, avg(score) OVER career AS career_avg_popularity,
       year - max(year) OVER (career GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING)
           AS years_since_previous
FROM {rated_credits}
WHERE role = 'director'
WINDOW one_year AS (PARTITION BY person_id, year), career AS (PARTITION BY person_id ORDER BY year)
QUALIFY row_number() OVER one_year = 1
