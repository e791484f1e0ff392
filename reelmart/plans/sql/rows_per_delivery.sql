-- The current bronze tables after each changed file.
WITH newest AS (
    SELECT runs.run_key AS ingestion_date, dataset, arg_max(files.file_id, own.run) AS file_id
    FROM {accepted_files} AS files
    JOIN {delivery_runs} AS own USING (file_id)
    JOIN {delivery_runs} AS runs ON own.run <= runs.run
    GROUP BY ALL
)
SELECT dataset, ingestion_date, NULL::TIMESTAMP AS dw_load_date, COLUMNS('cell_')
FROM {token_filled_lines} JOIN newest USING (file_id)
