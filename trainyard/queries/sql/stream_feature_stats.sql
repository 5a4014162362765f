SELECT coalesce(strftime(trip_start_timestamp, '%Y-%m'), 'unknown') AS start_month,
       feature,
       count(*) AS num_examples,
       count(*) - count(value) AS num_missing,
       count(*) FILTER (isnan(value)) AS num_nan,
       count(*) FILTER (value = 0) AS num_zeros,
       avg(finite) AS mean,
       stddev_pop(finite) AS std_dev,
       min(finite) AS min_value,
       max(finite) AS max_value
FROM $trip_amounts
GROUP BY start_month, feature
