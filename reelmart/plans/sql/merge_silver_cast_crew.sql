-- A surviving row was created when its last unbroken stay in the dumps began.
WITH runs AS (
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date DESC) AS age
    FROM (SELECT DISTINCT ingestion_date FROM title_principals)
), last_stay AS (
    SELECT * FROM {clean_cast_crew} JOIN runs USING (ingestion_date)
    QUALIFY age = row_number() OVER (PARTITION BY movie_id, person_id ORDER BY age)
), compared AS (
    SELECT *, row_number() OVER stay > 1
              AND (person_name IS DISTINCT FROM lag(person_name) OVER stay
                   OR role IS DISTINCT FROM lag(role) OVER stay) AS is_update
    FROM last_stay
    WINDOW stay AS (PARTITION BY movie_id, person_id ORDER BY ingestion_date)
)
SELECT movie_id, person_id, person_name, role,
       min(ingestion_date) OVER credit AS dw_create_date,
       max(ingestion_date) FILTER (is_update) OVER credit AS dw_update_date
FROM compared
WINDOW credit AS (PARTITION BY movie_id, person_id)
QUALIFY age = 1
