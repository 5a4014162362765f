SELECT split, weight_pounds, is_male, mother_age, race AS mother_race, plurality, gestation_weeks
FROM $valid_births
