-- One run per changed file. A made-up date per run lets the rules that go by date tell runs apart.
SELECT file_id, landed_on, (row_number() OVER (ORDER BY landed_at, file_id))::INTEGER AS run,
       DATE '2000-01-01' + run AS run_key
FROM {dated_files}
WHERE file_id IN (SELECT file_id FROM {skip_unchanged_files} WHERE action = 'loaded')
