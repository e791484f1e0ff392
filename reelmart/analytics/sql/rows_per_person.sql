SELECT nconst, count(*) AS row_count FROM {credit_cells} WHERE nconst IS NOT NULL GROUP BY ALL
