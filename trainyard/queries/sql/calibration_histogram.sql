SELECT model_id, slice[1] AS slice_column, slice[2] AS slice_value,
       CASE WHEN p < 0 THEN 0 WHEN p >= 1 THEN 10001 ELSE floor(p * 10000)::BIGINT + 1 END AS bucket,
       count(*) AS example_count, sum(label)::BIGINT AS sum_label, sum(p) AS sum_prediction
FROM (SELECT *, probability::DOUBLE AS p,
             unnest([['Overall', ''], ['trip_start_hour', trip_start_hour::VARCHAR]]) AS slice
      FROM prediction_log)
WHERE label IN (0, 1) AND isfinite(p) AND slice_value IS NOT NULL
GROUP BY ALL
