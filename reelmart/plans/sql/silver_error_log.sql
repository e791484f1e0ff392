-- read latest_rows as raw_rows
SELECT 'load_silver' AS proc_name, error_row, error_desc FROM {logged_problems}
