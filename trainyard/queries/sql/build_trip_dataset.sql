WITH cells AS (
    SELECT split, feature, number, NULL AS text,
           if(regexp_matches(feature, 'trip_miles|fare|tips|itude'), 'FLOAT', 'INT') AS kind
    FROM (SELECT split, COLUMNS('trip_|pickup_|dropoff_|fare|tips')::DOUBLE FROM $sampled_trips)
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (split))))
    UNION ALL
    SELECT split, feature, NULL, text, 'BYTES'
    FROM (SELECT split, payment_type, company FROM $sampled_trips)
    UNPIVOT INCLUDE NULLS (text FOR feature IN (payment_type, company))
)
SELECT split, feature,
       if(count(number) + count(text) > 0, kind, NULL) AS feature_type,
       count(*) AS num_examples,
       count(*) - count(number) - count(text) AS num_missing,
       if(num_missing = 0, 'required', 'optional') AS presence,
       avg(number) FILTER (isfinite(number)) AS mean,
       stddev_pop(excess) FILTER (isfinite(number)) AS std_dev,
       nullif(count(DISTINCT text), 0) AS num_unique,
       count(DISTINCT text) BETWEEN 1 AND 100 AS has_domain
FROM (SELECT *, number - min(number) FILTER (isfinite(number)) OVER (PARTITION BY split, feature)
                 AS excess
      FROM cells)
GROUP BY split, feature, kind
