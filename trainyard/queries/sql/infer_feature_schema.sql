SELECT split, feature,
       CASE WHEN feature IN ('trip_start_hour', 'trip_seconds', 'route_areas') THEN 'INT'
            WHEN feature IN ('payment_type', 'company', 'surcharges') THEN 'BYTES'
            ELSE 'FLOAT' END AS feature_type,
       if(count(length) = count(*), 'required', 'optional') AS presence,
       if(bool_and(length = 1), 'single', 'variable') AS valency,
       if(presence = 'required' AND count(DISTINCT length) = 1, nullif(max(length), 0), NULL)
           AS fixed_length
FROM $list_lengths
GROUP BY split, feature
