WITH listed AS (
    SELECT DISTINCT dataset, ingestion_date AS listed_on, cell_1 AS first_id,
           CASE WHEN dataset = 'title_principals' THEN cell_3 ELSE '' END AS second_id
    FROM {raw_cells}
    WHERE first_id IS NOT NULL AND second_id IS NOT NULL
), steps AS (
    SELECT *, lag(ingestion_date) OVER (PARTITION BY dataset ORDER BY ingestion_date)
                  AS previous_date
    FROM (SELECT DISTINCT dataset, ingestion_date FROM {raw_rows})
    QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT dataset, ingestion_date, previous_date,
           bool_or(listed_on = previous_date) AS was, bool_or(listed_on = ingestion_date) AS still
    FROM steps JOIN listed USING (dataset)
    WHERE listed_on IN (previous_date, ingestion_date)
    GROUP BY dataset, ingestion_date, previous_date, first_id, second_id
)
SELECT dataset, ingestion_date, previous_date,
       count(*) FILTER (was AND still) AS kept_keys,
       count(*) FILTER (NOT was) AS added_keys,
       count(*) FILTER (NOT still) AS lost_keys,
       10 * lost_keys > kept_keys + lost_keys AS looks_truncated
FROM compared
GROUP BY dataset, ingestion_date, previous_date
