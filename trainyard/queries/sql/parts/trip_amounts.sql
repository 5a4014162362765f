-- One row per trip and amount, at full precision.
SELECT *, if(isfinite(value), value, NULL) AS finite
FROM (SELECT trip_start_timestamp, fare, tips, trip_miles, trip_seconds::DOUBLE AS trip_seconds
      FROM taxi_trips)
UNPIVOT INCLUDE NULLS (value FOR feature IN (fare, tips, trip_miles, trip_seconds))
