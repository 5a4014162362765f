SELECT split,
       concat_ws(',', weight_pounds, is_male_text, mother_age, race, plurality, gestation_weeks) AS line
FROM $valid_births
