-- read changing_files as delivered_files
-- read changing_lines as delivered_lines
SELECT dataset, file_id, landed_on AS ingestion_date,
       cells[1] AS cell_1, cells[2] AS cell_2, cells[3] AS cell_3, cells[4] AS cell_4,
       cells[5] AS cell_5, cells[6] AS cell_6, cells[7] AS cell_7, cells[8] AS cell_8,
       cells[9] AS cell_9
FROM (SELECT file_id, [nullif(cell, '') FOR cell IN cells] AS cells FROM {named_cells})
JOIN {accepted_files} AS delivery USING (file_id)
WHERE NOT EXISTS (
    SELECT 1 FROM {accepted_files} AS earlier
    WHERE earlier.dataset = delivery.dataset
      AND earlier.modified_at >= delivery.modified_at
      AND (earlier.landed_at, earlier.file_id) < (delivery.landed_at, delivery.file_id)
)
