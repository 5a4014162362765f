-- Trapezoids between the points of 200 thresholds.
WITH points AS (
    SELECT model_id, slice_column, slice_value, threshold,
           count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           count(*) FILTER (probability > threshold AND label = 1) AS tp,
           count(*) FILTER (probability > threshold AND label = 0) AS fp,
           if(tp + fp = 0, 1, tp / (tp + fp)) AS exactness
    FROM (SELECT *, unnest([-1e-7] || [i / 199 FOR i IN range(1, 199)] || [1 + 1e-7]) AS threshold
          FROM $hour_slices)
    GROUP BY model_id, slice_column, slice_value, threshold
), strips AS (
    SELECT *,
           (fp - lead(fp) OVER rising) * (tp + lead(tp) OVER rising) / 2 AS roc,
           (tp - lead(tp) OVER rising) * (exactness + lead(exactness) OVER rising) / 2 AS pr
    FROM points
    WINDOW rising AS (PARTITION BY model_id, slice_column, slice_value ORDER BY threshold)
)
SELECT model_id, slice_column, slice_value, positives, negatives,
       if(positives * negatives > 0, sum(roc) / positives / negatives, NULL) AS auc,
       if(positives * negatives > 0, sum(pr) / positives, NULL) AS auc_precision_recall
FROM strips
GROUP BY model_id, slice_column, slice_value, positives, negatives
