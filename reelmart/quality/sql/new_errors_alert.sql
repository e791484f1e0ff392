WITH problems AS (
    SELECT runs.ingestion_date AS run_date, error_desc, error_row,
           count(*) FILTER (entries.ingestion_date = runs.ingestion_date) AS this_run,
           count(*) FILTER (entries.ingestion_date = runs.previous_date) AS last_run
    FROM {title_dates} AS runs
    JOIN {logged_problems} AS entries
      ON entries.ingestion_date IN (runs.ingestion_date, runs.previous_date)
    GROUP BY ALL
)
SELECT run_date, error_desc, sum(this_run)::BIGINT AS logged_rows,
       count(*) FILTER (last_run = 0) AS new_problems,
       count(*) FILTER (this_run > 0 AND last_run > 0) AS lasting_problems,
       count(*) FILTER (this_run = 0) AS resolved_problems
FROM problems
GROUP BY ALL
