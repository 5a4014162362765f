-- One row per trip and numeric raw feature.
FROM (SELECT split, COLUMNS('trip_|pickup_|dropoff_|fare|tips')::DOUBLE FROM $raw_trips)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split))))
