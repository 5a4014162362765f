-- The list-valued examples without null elements.
SELECT example_id, split, list_filter(COLUMNS(* EXCLUDE (example_id, split)), lambda x: x IS NOT NULL)
FROM trip_feature_lists
