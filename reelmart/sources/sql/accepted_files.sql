-- The files whose header names the whole key and no column twice, with the place of each column.
SELECT files.*, suffix(line_text, chr(13)) AS crlf,
       [list_position(named, name) FOR name IN declared] AS places
FROM {dated_files} AS files
JOIN (
    SELECT dataset, [replace(name, '_', '') FOR name IN column_names] AS declared
    FROM {dataset_layouts}
) USING (dataset)
JOIN (
    SELECT file_id, line_text,
           [lower(replace(trim(name, ' '), '_', ''))
            FOR name IN string_split(regexp_replace(line_text, '\r$', ''), chr(9))] AS named
    FROM {delivered_lines}
    WHERE line_no = 1
) USING (file_id)
WHERE list_has_all(named, list_intersect(declared, ['tconst', 'nconst']))
  AND len([name FOR name IN named IF list_contains(declared, name)])
      = len(list_intersect(named, declared))
