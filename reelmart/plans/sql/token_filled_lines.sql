SELECT file_id,
       cells[1] AS cell_1, cells[2] AS cell_2, cells[3] AS cell_3, cells[4] AS cell_4,
       cells[5] AS cell_5, cells[6] AS cell_6, cells[7] AS cell_7, cells[8] AS cell_8,
       cells[9] AS cell_9
FROM (
    SELECT file_id, [CASE WHEN cell = '' THEN '\N' ELSE cell END FOR cell IN cells] AS cells
    FROM {named_cells}
)
