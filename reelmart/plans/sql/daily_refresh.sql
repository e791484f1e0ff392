-- read reloaded_rows as raw_rows
SELECT * FROM {merged_gold_rows}
