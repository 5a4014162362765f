-- The same with doubles narrowed to 32 bits, and the label.
SELECT *,
       (NOT isnan(coalesce(tips, 0)) AND NOT isnan(coalesce(fare, 0))
        AND coalesce(tips, 0) > coalesce(fare, 0) * 0.2::FLOAT)::BIGINT AS label
FROM (
    SELECT COLUMNS(lambda name: name NOT SIMILAR TO 'trip_miles|fare|tips|.*itude'),
           coalesce(TRY_CAST(COLUMNS('trip_miles|fare|tips|itude') AS FLOAT),
                    (COLUMNS('trip_miles|fare|tips|itude') * 'inf'::DOUBLE)::FLOAT)
    FROM $split_trips
)
