-- One row per list-valued example and feature.
FROM (SELECT example_id, split, len(COLUMNS(* EXCLUDE (example_id, split))) FROM $list_examples)
UNPIVOT INCLUDE NULLS (length FOR feature IN (COLUMNS(* EXCLUDE (example_id, split))))
