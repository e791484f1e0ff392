SELECT file_id, line_no, dataset, landed_on AS ingestion_date, COLUMNS('cell_')
FROM {data_lines}
WHERE file_id IN (SELECT file_id FROM {skip_unchanged_files} WHERE action = 'loaded')
