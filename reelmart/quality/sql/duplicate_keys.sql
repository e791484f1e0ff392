SELECT dataset, ingestion_date,
       CASE WHEN dataset = 'name_basics' THEN '' ELSE cell_1 END AS tconst,
       CASE dataset WHEN 'name_basics' THEN cell_1 WHEN 'title_principals' THEN cell_3
            ELSE '' END AS nconst,
       count(*) AS row_count,
       count(DISTINCT [cell_2, cell_3, cell_4, cell_5, cell_6, cell_7, cell_8, cell_9])
           AS version_count
FROM {raw_cells}
WHERE tconst IS NOT NULL AND nconst IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
