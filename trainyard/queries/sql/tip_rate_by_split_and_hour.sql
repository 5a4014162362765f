SELECT *
FROM (SELECT split, coalesce(trip_start_hour, -1) AS trip_start_hour,
             count(*) AS trips, sum(label)::BIGINT AS big_tippers, avg(label) AS big_tip_rate
      FROM $raw_trips GROUP BY ALL)
JOIN (SELECT split, coalesce(trip_start_hour, -1) AS trip_start_hour,
             avg(coalesce(fare, 0)) FILTER (isfinite(coalesce(fare, 0))) AS mean_fare
      FROM $split_trips GROUP BY ALL)
USING (split, trip_start_hour)
