SELECT dataset, ingestion_date, count(*) AS row_count,
       date_diff('second', min(loaded), max(loaded)) AS duration_seconds,
       count(*) FILTER (loaded::DATE > ingestion_date) AS late_rows,
       greatest(max(loaded::DATE - ingestion_date), 0)::INTEGER AS max_days_late
FROM (SELECT *, make_timestamp(epoch_us(dw_load_date)) AS loaded FROM {raw_rows})
GROUP BY dataset, ingestion_date
