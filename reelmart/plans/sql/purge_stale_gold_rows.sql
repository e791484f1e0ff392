SELECT table_name, genre, entry_key, score, coalesce(dw_update_date, dw_create_date) AS last_seen
FROM {merged_gold_rows}
ANTI JOIN (
    SELECT * FROM {gold_source_keys}
    WHERE run_date = (SELECT max(ingestion_date) FROM title_basics)
) USING (table_name, genre, entry_key)
