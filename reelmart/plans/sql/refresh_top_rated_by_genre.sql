-- read latest_rows as raw_rows
SELECT * EXCLUDE (ingestion_date) FROM {best_rated_by_genre}
