SELECT model_id, scored_at::DATE AS scored_date, slice_column, slice_value,
       count(*) AS example_count,
       avg(label) AS label_mean,
       avg(probability) AS prediction_mean,
       avg(row_loss) AS average_loss,
       avg(((probability > 0.5) = (label = 1))::INT) AS accuracy
FROM $hour_slices
GROUP BY ALL
