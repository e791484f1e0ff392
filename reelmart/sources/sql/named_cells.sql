-- The data lines of accepted files, with their cells in declared order: '' where a cell is empty or
-- absent, and null where the header lacks the column.
SELECT file_id, [CASE WHEN place > 0 THEN coalesce(pieces[place], '') END FOR place IN places] AS cells
FROM (
    SELECT file_id, places,
           CASE WHEN crlf THEN regexp_replace(line_text, '\r$', '') ELSE line_text END AS line,
           string_split(line, chr(9)) AS pieces
    FROM {delivered_lines} JOIN {accepted_files} USING (file_id)
    WHERE line_no <> 1
)
WHERE trim(line, ' ' || chr(9)) <> ''
