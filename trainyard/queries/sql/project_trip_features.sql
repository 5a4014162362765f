SELECT unique_key AS row_id, COLUMNS('trip_|pickup_|dropoff_|fare|tips|payment_type|company')
FROM $split_trips
