SELECT * EXCLUDE (ingestion_date) FROM {clean_movies}
WHERE ingestion_date = (SELECT max(ingestion_date) FROM title_basics)
