SELECT feature,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value DESC) - 1 AS token_id,
       value AS token,
       count(*) AS frequency
FROM $trip_strings
WHERE split = 'train' AND feature IN ('payment_type', 'company')
  AND value <> '' AND NOT regexp_matches(value, '[\r\n]')
GROUP BY feature, value
QUALIFY token_id < 1000
