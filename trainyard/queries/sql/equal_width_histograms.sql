WITH ranged AS (
    SELECT *, min(value) OVER own AS bottom, max(value) OVER own AS top
    FROM $trip_numbers
    WHERE isfinite(value)
    WINDOW own AS (PARTITION BY split, feature)
)
SELECT split, feature, bucket,
       bottom + bucket * (top - bottom) / 10 AS low,
       if(bucket = 9, top, bottom + (bucket + 1) * (top - bottom) / 10) AS high,
       count(*) FILTER (top = bottom OR least(floor(10 * (value - bottom) / (top - bottom)), 9) = bucket)
           AS sample_count
FROM (SELECT *, unnest(range(if(top = bottom, 1, 10))) AS bucket FROM ranged)
GROUP BY split, feature, bucket, bottom, top
