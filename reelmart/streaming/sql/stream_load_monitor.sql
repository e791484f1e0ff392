SELECT time_bucket(INTERVAL 10 MINUTES, loaded) AS window_start, ingestion_date,
       count(*) AS row_count,
       count(*) FILTER (loaded::DATE > ingestion_date) AS late_rows,
       count(*) FILTER (tconst IS NULL OR nconst IS NULL) AS missing_id_rows
FROM (SELECT *, make_timestamp(epoch_us(dw_load_date)) AS loaded FROM {credit_cells})
GROUP BY ALL
