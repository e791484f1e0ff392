-- Each table's newest dump, under one common date so that the four can be joined.
SELECT * REPLACE (DATE '9999-12-31' AS ingestion_date)
FROM (
    SELECT * FROM {stored_rows}
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY dataset)
)
