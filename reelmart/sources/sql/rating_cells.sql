SELECT ingestion_date, dw_load_date,
       cell_1 AS tconst, cell_2 AS average_rating, cell_3 AS num_votes,
       CASE WHEN cell_2 SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
                 AND isfinite(TRY_CAST(cell_2 AS DOUBLE))
            THEN TRY_CAST(cell_2 AS DOUBLE) END AS rating,
       CASE WHEN cell_3 SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(cell_3 AS INTEGER) END AS votes
FROM {raw_cells}
WHERE dataset = 'title_ratings'
