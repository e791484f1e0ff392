-- The data lines of all files of known datasets, split into their dataset's columns.
SELECT file_id, line_no, dataset, landed_on, width,
       cells[1] AS cell_1, cells[2] AS cell_2, cells[3] AS cell_3, cells[4] AS cell_4,
       cells[5] AS cell_5, cells[6] AS cell_6, cells[7] AS cell_7, cells[8] AS cell_8,
       cells[9] AS cell_9
FROM (
    SELECT *, [nullif(cell, '') FOR cell IN string_split(line_text, chr(9))[1:width]] AS cells
    FROM landed_lines JOIN {dated_files} USING (file_id) JOIN {dataset_layouts} USING (dataset)
    WHERE line_no <> 1 AND trim(line_text, ' ' || chr(9)) <> ''
)
