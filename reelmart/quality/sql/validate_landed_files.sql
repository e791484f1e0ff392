WITH lines AS (
    SELECT *, len(string_split(line_text, chr(9))) AS cells,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank' ELSE 'data' END AS kind
    FROM landed_lines
)
SELECT file_id, dataset,
       count(*) FILTER (kind = 'header' AND line_text = array_to_string(column_names, chr(9))) > 0
           AS header_ok,
       count(*) FILTER (kind = 'data') AS data_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'data' AND cells < width) AS short_lines,
       count(*) FILTER (kind = 'data' AND cells > width) AS long_lines
FROM landed_files JOIN {dataset_layouts} USING (dataset) LEFT JOIN lines USING (file_id)
GROUP BY file_id, dataset
