SELECT * FROM $sampled_trips
