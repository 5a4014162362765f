SELECT period, feature,
       count(*) AS num_examples,
       count(*) - count(value) AS num_missing,
       count(finite) AS num_finite,
       avg(finite) AS mean,
       stddev_pop(finite) AS std_dev,
       min(finite) AS min_value,
       max(finite) AS max_value
FROM (SELECT *, unnest([coalesce(year(trip_start_timestamp)::VARCHAR, 'unknown'), 'all']) AS period
      FROM $trip_amounts)
GROUP BY period, feature
