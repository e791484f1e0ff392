-- The movies that count for their directors, unless a statement substitutes others.
SELECT * FROM {dated_popularity}
