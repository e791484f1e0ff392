-- read latest_rows as raw_rows
WITH claims AS (
    SELECT DISTINCT nconst, trim(unnest(string_split(known_for_titles, ',')), ' ') AS tconst
    FROM {person_cells}
)
SELECT nconst, tconst,
       EXISTS (SELECT 1 FROM {title_cells} AS t WHERE t.tconst = claims.tconst) AS title_listed,
       EXISTS (
           SELECT 1 FROM {credit_cells} AS c
           WHERE c.tconst = claims.tconst AND c.nconst = claims.nconst
       ) AS person_credited
FROM claims
WHERE nconst IS NOT NULL AND tconst NOT IN ('', '\N', 'NULL')
