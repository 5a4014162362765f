-- The appended null keeps the row of a feature that has no values.
WITH elements AS (
    SELECT split, feature, unnest(list_append(list, NULL)) AS value
    FROM (SELECT split, COLUMNS('trip_|route_areas|fare|tolls|pickup_point|leg_miles')::DOUBLE[]
          FROM trip_feature_lists)
    UNPIVOT INCLUDE NULLS (list FOR feature IN (COLUMNS(* EXCLUDE (split))))
)
SELECT split, feature,
       count(value) AS num_values,
       count(*) FILTER (isnan(value)) AS num_nan,
       count(*) FILTER (isinf(value)) AS num_infinite,
       count(*) FILTER (value = 0) AS num_zeros,
       avg(finite) AS mean,
       stddev_pop(finite) AS std_dev,
       min(finite) AS min_value,
       list(finite ORDER BY finite)[(count(finite) + 1) // 2] AS median,
       max(finite) AS max_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM elements)
GROUP BY split, feature
