-- read latest_rows as raw_rows
SELECT nconst AS person_id,
       CASE WHEN nconst IN (SELECT nconst FROM {person_cells}) THEN 'no_name'
            ELSE 'not_listed' END AS reason,
       count(*) AS credit_rows, count(DISTINCT tconst) AS title_count
FROM {credit_cells}
ANTI JOIN (SELECT * FROM {person_cells} WHERE primary_name IS NOT NULL) USING (nconst)
WHERE nconst IS NOT NULL
GROUP BY nconst
