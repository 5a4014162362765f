SELECT split, feature,
       count(*) AS num_examples,
       count(*) - count(value) AS num_missing,
       avg(value) FILTER (isfinite(value)) AS mean,
       stddev_pop(value) FILTER (isfinite(value)) AS std_dev,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM (SELECT split,
             COLUMNS(['weight_pounds', 'is_male', 'mother_age', 'plurality', 'gestation_weeks'])::DOUBLE
      FROM $valid_births)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split))))
GROUP BY split, feature
