SELECT * EXCLUDE (ingestion_date), ingestion_date FROM {dated_popularity}
