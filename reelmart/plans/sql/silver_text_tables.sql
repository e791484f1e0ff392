-- read latest_rows as raw_rows
SELECT dataset, COLUMNS('cell_') FROM {raw_cells}
