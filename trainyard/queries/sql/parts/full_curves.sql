-- The confusion matrix at all 10,001 steps, from one sorted list of scores and thresholds.
WITH events AS (
    SELECT model_id, slice_column, slice_value, probability AS threshold, label, NULL AS step
    FROM $hour_slices
    UNION ALL
    SELECT model_id, slice_column, slice_value, step / 10000, NULL, step
    FROM (SELECT *, unnest(range(10001)) AS step
          FROM (SELECT DISTINCT model_id, slice_column, slice_value FROM $hour_slices))
), counted AS (
    SELECT model_id, slice_column, slice_value, step, threshold,
           count(nullif(label, 0)) OVER slice - count(nullif(label, 0)) OVER rising AS tp,
           count(nullif(label, 1)) OVER slice - count(nullif(label, 1)) OVER rising AS fp,
           count(nullif(label, 1)) OVER rising AS tn,
           count(nullif(label, 0)) OVER rising AS fn
    FROM events
    WINDOW slice AS (PARTITION BY model_id, slice_column, slice_value),
           rising AS (PARTITION BY model_id, slice_column, slice_value ORDER BY threshold)
)
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM counted
WHERE step IS NOT NULL
