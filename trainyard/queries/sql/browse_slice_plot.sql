SELECT * EXCLUDE (slice_column, slice_value) FROM $full_curves WHERE slice_value = '5'
