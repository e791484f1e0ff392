-- read well_known_movies as counted_movies
SELECT * FROM {dated_top_directors}
