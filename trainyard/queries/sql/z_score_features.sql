WITH filled AS (
    SELECT unique_key, split,
           coalesce(trip_miles, 0)::DOUBLE AS trip_miles_xf,
           coalesce(fare, 0)::DOUBLE AS fare_xf,
           coalesce(trip_seconds, 0)::DOUBLE AS trip_seconds_xf
    FROM $raw_trips
), fitted AS (
    SELECT feature, avg(value) AS mean, nullif(stddev_pop(value), 0) AS deviation
    FROM filled UNPIVOT (value FOR feature IN (trip_miles_xf, fare_xf, trip_seconds_xf))
    WHERE split = 'train' AND isfinite(value)
    GROUP BY feature
)
SELECT unique_key, split,
       (trip_miles_xf - coalesce(means['trip_miles_xf'], 0))
           / coalesce(deviations['trip_miles_xf'], 1) AS trip_miles_xf,
       (fare_xf - coalesce(means['fare_xf'], 0)) / coalesce(deviations['fare_xf'], 1) AS fare_xf,
       (trip_seconds_xf - coalesce(means['trip_seconds_xf'], 0))
           / coalesce(deviations['trip_seconds_xf'], 1) AS trip_seconds_xf
FROM (SELECT *,
             (SELECT map(list(feature), list(mean)) FROM fitted) AS means,
             (SELECT map(list(feature), list(deviation)) FROM fitted) AS deviations
      FROM filled)
