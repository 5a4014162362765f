SELECT * FROM $slice_areas
