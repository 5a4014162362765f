SELECT example_id, split,
       trip_start_hour[1] AS trip_start_hour,
       payment_type[1] AS payment_type,
       pickup_point::FLOAT[] AS pickup_point,
       coalesce(fare[1], 0)::FLOAT AS fare,
       coalesce(trip_seconds[1], 0) AS trip_seconds,
       coalesce(company[1], '') AS company
FROM $list_examples AS example
WHERE len(example.trip_start_hour) = 1
  AND len(example.payment_type) = 1
  AND len(example.pickup_point) = 2
  AND greatest(0, len(example.fare), len(example.trip_seconds), len(example.company)) <= 1
