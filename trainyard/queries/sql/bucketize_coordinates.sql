WITH filled AS (
    SELECT unique_key, split, coalesce(COLUMNS('itude'), 0) FROM $raw_trips
), sorted AS (
    SELECT feature, list(value ORDER BY value) AS numbers, count(*) AS n
    FROM filled UNPIVOT (value FOR feature IN (COLUMNS('itude')))
    WHERE split = 'train' AND isfinite(value)
    GROUP BY feature
), fitted AS (
    SELECT feature, list_distinct([numbers[(k * n + 9) // 10] FOR k IN range(1, 10)]) AS boundaries
    FROM sorted
)
SELECT unique_key, split,
       coalesce(len([b FOR b IN cuts['pickup_latitude'] IF b <= pickup_latitude]), 0)
           AS pickup_latitude_xf,
       coalesce(len([b FOR b IN cuts['pickup_longitude'] IF b <= pickup_longitude]), 0)
           AS pickup_longitude_xf,
       coalesce(len([b FOR b IN cuts['dropoff_latitude'] IF b <= dropoff_latitude]), 0)
           AS dropoff_latitude_xf,
       coalesce(len([b FOR b IN cuts['dropoff_longitude'] IF b <= dropoff_longitude]), 0)
           AS dropoff_longitude_xf
FROM (SELECT *, (SELECT map(list(feature), list(boundaries)) FROM fitted) AS cuts FROM filled)
