SELECT split, feature,
       count(*) - count(value) AS num_missing,
       count(*) FILTER (isnan(value)) AS num_nan,
       count(finite) AS num_finite,
       count(*) FILTER (finite = 0) AS num_zeros,
       avg(finite) AS mean,
       stddev_pop(excess) AS std_dev,
       min(finite) AS min_value,
       list(finite ORDER BY finite)[(count(finite) + 1) // 2] AS median,
       max(finite) AS max_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite,
             finite - min(finite) OVER (PARTITION BY split, feature) AS excess
      FROM $trip_numbers)
GROUP BY split, feature
