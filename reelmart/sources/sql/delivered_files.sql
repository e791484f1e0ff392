-- The landing zone that the loads read, unless a statement substitutes another.
SELECT * FROM landed_files
