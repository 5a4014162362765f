SELECT feature,
       if(list_contains(tokens, token), -1, ('0x' || substr(md5(token), 1, 13))::BIGINT % 10)
           AS overflow_bucket,
       count(*) AS trips,
       count(DISTINCT token) AS distinct_values,
       count(*) / (SELECT count(*) FROM taxi_trips) AS trip_share
FROM (SELECT feature, coalesce(value, '') AS token FROM $trip_strings)
JOIN saved_transform USING (feature)
GROUP BY feature, overflow_bucket
