WITH ranged AS (
    SELECT gestation_weeks::DOUBLE AS weeks,
           if(min(weeks) OVER () = max(weeks) OVER (), 0.5, 0) AS margin,
           min(weeks) OVER () - margin AS bottom,
           max(weeks) OVER () + margin AS top
    FROM $valid_births
    WHERE split = 'train'
)
SELECT bin,
       bottom + bin * (top - bottom) / 10 AS low,
       bottom + (bin + 1) * (top - bottom) / 10 AS high,
       count(*) FILTER (least(floor(10 * (weeks - bottom) / (top - bottom)), 9) = bin) AS sample_count
FROM (SELECT *, unnest(range(10)) AS bin FROM ranged)
GROUP BY bin, bottom, top
