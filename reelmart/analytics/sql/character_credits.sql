-- read latest_rows as raw_rows
WITH parsed AS (
    SELECT tconst, nconst, TRY_CAST(characters AS JSON) AS document
    FROM {credit_cells}
    -- DuckDB tolerates a trailing comma; JSON does not.
    WHERE tconst IS NOT NULL AND nconst IS NOT NULL AND NOT regexp_matches(characters, ',\s*\]\s*$')
), listed AS (
    SELECT tconst, nconst, trim(unnest(document ->> '$[*]'), ' ') AS character_name
    FROM parsed
    WHERE json_type(document) = 'ARRAY'
      AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$[*]'))
)
SELECT DISTINCT * FROM listed WHERE character_name <> ''
