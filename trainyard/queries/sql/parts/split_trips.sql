-- Every trip with its selection chance, its split at full size and its calendar features.
SELECT * REPLACE (floor(epoch(trip_start_timestamp))::BIGINT AS trip_start_timestamp),
       month(trip.trip_start_timestamp) AS trip_start_month,
       hour(trip.trip_start_timestamp) AS trip_start_hour,
       dayofweek(trip.trip_start_timestamp) + 1 AS trip_start_day,
       ('0x' || substr(md5(unique_key), 1, 13))::BIGINT / pow(2, 52) AS chance,
       if(chance <= 0.75, 'train', 'eval') AS split
FROM taxi_trips AS trip
