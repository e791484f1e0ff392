-- read rows_per_delivery as raw_rows
SELECT table_name, genre, entry_key, score, amount,
       created.landed_on AS dw_create_date, updated.landed_on AS dw_update_date,
       created.run AS create_run, updated.run AS update_run,
       coalesce(updated.run, created.run) < (SELECT max(run) FROM {delivery_runs}) AS purged
FROM {merged_gold_rows} AS gold
JOIN {delivery_runs} AS created ON created.run_key = gold.dw_create_date
LEFT JOIN {delivery_runs} AS updated ON updated.run_key = gold.dw_update_date
