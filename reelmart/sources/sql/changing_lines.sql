SELECT * FROM drifted_lines
