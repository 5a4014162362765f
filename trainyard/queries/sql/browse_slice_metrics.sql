SELECT model_id, trip_start_hour,
       count(*) AS example_count,
       avg(label) AS label_mean,
       avg(probability) AS prediction_mean,
       avg(row_loss) AS average_loss,
       avg(((probability > 0.5) = (label = 1))::INT) AS accuracy
FROM $predictions
WHERE trip_start_hour IS NOT NULL
GROUP BY ALL
