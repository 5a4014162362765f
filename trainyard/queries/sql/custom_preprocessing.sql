WITH kept AS (
    SELECT *, weight_pounds / gestation_weeks AS growth
    FROM $valid_births
    WHERE isfinite(weight_pounds)
), scaled AS (
    SELECT *, (growth - (SELECT avg(growth) FROM kept WHERE split = 'train'))
        / (SELECT coalesce(nullif(stddev_pop(growth), 0), 1) FROM kept WHERE split = 'train')
        AS growth_xf
    FROM kept
), train AS (
    FROM scaled WHERE split = 'train'
), boundaries AS (
    SELECT DISTINCT unnest([ages[(k * n + 3) // 4] FOR k IN range(1, 4)]) AS age
    FROM (SELECT list(mother_age ORDER BY mother_age) AS ages, count(*) AS n FROM train)
)
SELECT split, growth_xf,
       (abs(growth_xf) - (SELECT avg(abs(growth_xf)) FROM train))
           / (SELECT coalesce(nullif(stddev_pop(abs(growth_xf)), 0), 1) FROM train) AS growth_gap_xf,
       (SELECT count(*) FROM boundaries WHERE age <= mother_age) AS mother_age_xf,
       coalesce(is_male, false)::BIGINT AS is_male_xf
FROM scaled
