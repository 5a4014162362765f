SELECT model_id,
       floor(probability * 10000)::BIGINT + 1 AS bucket,
       count(*) AS example_count,
       sum(label)::BIGINT AS sum_label,
       sum(probability) AS sum_prediction
FROM $predictions
WHERE trip_start_hour = 5
GROUP BY ALL
