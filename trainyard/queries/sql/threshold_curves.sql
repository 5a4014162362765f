SELECT * EXCLUDE (threshold)
FROM $full_curves
QUALIFY tp + fp IS DISTINCT FROM
        lag(tp + fp) OVER (PARTITION BY model_id, slice_column, slice_value ORDER BY step)
