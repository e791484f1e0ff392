SELECT ingestion_date, cell_1 AS nconst, cell_2 AS primary_name, cell_3 AS birth_year,
       cell_4 AS death_year, cell_5 AS primary_profession, cell_6 AS known_for_titles,
       second_is_stored_null AS name_is_stored_null
FROM {raw_cells}
WHERE dataset = 'name_basics'
