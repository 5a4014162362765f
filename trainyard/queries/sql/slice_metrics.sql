SELECT * FROM (
    SELECT model_id, slice_column, slice_value,
           count(*)::DOUBLE AS example_count,
           avg(label) AS "label/mean",
           avg(probability) AS "prediction/mean",
           avg(row_loss) AS average_loss,
           40 * avg(row_loss) AS loss,
           avg(((probability > 0.5) = (label = 1))::INT) AS accuracy,
           greatest(avg(label), avg(1 - label)) AS accuracy_baseline,
           coalesce(avg(label) FILTER (probability > 0.5), 0) AS "precision",
           coalesce(avg((probability > 0.5)::INT) FILTER (label = 1), 0) AS recall
    FROM $hour_slices
    GROUP BY model_id, slice_column, slice_value
) UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (model_id, slice_column, slice_value))))
