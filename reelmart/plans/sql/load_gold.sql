WITH runs AS (
    SELECT ingestion_date AS run_date,
           unnest(['movie_popularity', 'top_by_genre', 'director_analytics']) AS table_name
    FROM {title_dates}
), merged AS (
    SELECT *, run_date = min(run_date) OVER (PARTITION BY table_name, genre, entry_key) AS is_new
    FROM {gold_source_keys}
), counted AS (
    SELECT run_date, table_name, count(*) FILTER (is_new) AS inserted_rows,
           count(*) FILTER (NOT is_new) AS updated_rows
    FROM runs LEFT JOIN merged USING (run_date, table_name)
    GROUP BY ALL
)
SELECT *, sum(inserted_rows) OVER (PARTITION BY table_name ORDER BY run_date)::BIGINT AS total_rows
FROM counted
