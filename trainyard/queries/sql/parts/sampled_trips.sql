-- The split and the raw features of a tenth of the trips.
SELECT if(chance > 0.075, 'eval', 'train') AS split,
       COLUMNS('trip_|pickup_|dropoff_|fare|tips|payment_type|company')
FROM $raw_trips
WHERE chance < 0.1
