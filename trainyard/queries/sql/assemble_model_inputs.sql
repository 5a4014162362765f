WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS trip FROM $raw_trips
), tokens AS (
    SELECT trip, feature,
           coalesce(list_position(tokens, value) - 1,
                    len(tokens) + ('0x' || substr(md5(value), 1, 13))::BIGINT % 10) AS result
    FROM (SELECT trip, coalesce(COLUMNS('payment_type|company'), '') FROM numbered)
    UNPIVOT (value FOR feature IN (payment_type, company))
    JOIN saved_transform USING (feature)
), numbers AS (
    SELECT trip, feature,
           CASE kind WHEN 'z_score' THEN (value - constants[1]) / sqrt(constants[2])
                     WHEN 'buckets' THEN len([b FOR b IN constants IF b <= value])
                     ELSE value END AS result
    FROM (SELECT trip, coalesce(COLUMNS('trip_|itude|fare'), 0)::DOUBLE FROM numbered)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (trip))))
    LEFT JOIN saved_transform USING (feature)
), layout(feature, start, width) AS (
    VALUES ('payment_type', 0, 1010), ('company', 1010, 1010),
           ('pickup_latitude', 2020, 10), ('pickup_longitude', 2030, 10),
           ('dropoff_latitude', 2040, 10), ('dropoff_longitude', 2050, 10),
           ('trip_start_hour', 2060, 24), ('trip_start_day', 2084, 31), ('trip_start_month', 2115, 12)
)
SELECT unique_key,
       list(start + if(result BETWEEN 0 AND width - 1, result, 0)::BIGINT ORDER BY start)
           FILTER (start IS NOT NULL) AS wide_slots,
       max(result) FILTER (feature = 'trip_miles') AS trip_miles_xf,
       max(result) FILTER (feature = 'fare') AS fare_xf,
       max(result) FILTER (feature = 'trip_seconds') AS trip_seconds_xf,
       label
FROM (FROM tokens UNION ALL FROM numbers)
LEFT JOIN layout USING (feature)
JOIN numbered USING (trip)
GROUP BY trip, unique_key, label
