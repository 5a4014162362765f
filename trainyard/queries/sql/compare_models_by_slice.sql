SELECT slice[1] AS slice_column, slice[2] AS slice_value, model_id,
       count(*) AS example_count,
       avg(row_loss) AS average_loss,
       min(avg(row_loss)) OVER (PARTITION BY slice) AS best_loss,
       row_number() OVER (PARTITION BY slice ORDER BY avg(row_loss), model_id) AS loss_rank
FROM (SELECT *, unnest([['Overall', ''], ['trip_start_hour', trip_start_hour::VARCHAR],
                        ['payment_type', payment_type]]) AS slice
      FROM $predictions)
WHERE slice[2] IS NOT NULL
GROUP BY slice, model_id
