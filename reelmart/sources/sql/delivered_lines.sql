SELECT * FROM landed_lines
