SELECT split, count(*) AS total_rows, sum(valid::INT)::BIGINT AS valid_rows,
       sum(COLUMNS('bad_')::INT)::BIGINT
FROM $placed_births
GROUP BY split
