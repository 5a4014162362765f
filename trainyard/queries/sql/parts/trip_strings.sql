-- One row per trip and string column.
FROM (SELECT split, unique_key, taxi_id, payment_type, company FROM $split_trips)
UNPIVOT INCLUDE NULLS (value FOR feature IN (unique_key, taxi_id, payment_type, company))
