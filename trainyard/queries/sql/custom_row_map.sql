SELECT coalesce(COLUMNS('weight_pounds|^mother_age|^plurality|gestation_weeks')::VARCHAR, 'None'),
       is_male_text AS is_male,
       race AS mother_race
FROM $placed_births
