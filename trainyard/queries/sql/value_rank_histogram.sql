SELECT split, feature, row_number() OVER ranked AS rank, value, frequency,
       sum(frequency) OVER ranked / sum(frequency) OVER (PARTITION BY split, feature)
           AS cumulative_share
FROM $list_strings
WINDOW ranked AS (PARTITION BY split, feature ORDER BY frequency DESC, value DESC)
QUALIFY rank <= 1000
