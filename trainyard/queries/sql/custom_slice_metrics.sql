-- The area comes from the rank sum of the positives, tied scores sharing their mean rank.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM (SELECT *, unnest([['Overall', ''], ['company', company]]) AS slice FROM $predictions)
    WHERE slice[2] IS NOT NULL
    WINDOW rising AS (PARTITION BY model_id, slice ORDER BY probability)
)
SELECT model_id, slice[1] AS slice_column, slice[2] AS slice_value,
       count(*) AS example_count,
       avg((probability - label) ** 2) AS brier_score,
       sum(probability) / nullif(sum(label), 0) AS calibration_ratio,
       (sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS exact_auc
FROM ranked
GROUP BY ALL
