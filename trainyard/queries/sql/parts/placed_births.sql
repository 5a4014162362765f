-- Every birth record with its split and the rules that it fails.
SELECT *,
       CASE WHEN year BETWEEN 1980 AND 2004 THEN 'train'
            WHEN year BETWEEN 2005 AND 2007 THEN 'eval'
            WHEN year = 2008 THEN 'test' ELSE 'none' END AS split,
       (weight_pounds > 0 AND NOT isnan(weight_pounds)) IS NOT TRUE AS bad_weight,
       (mother_age > 0) IS NOT TRUE AS bad_mother_age,
       (plurality > 0) IS NOT TRUE AS bad_plurality,
       (gestation_weeks > 0) IS NOT TRUE AS bad_gestation,
       (month > 0) IS NOT TRUE AS bad_month,
       NOT (bad_weight OR bad_mother_age OR bad_plurality OR bad_gestation OR bad_month) AS valid,
       CASE mother_race
           WHEN 1 THEN 'White' WHEN 2 THEN 'Black' WHEN 3 THEN 'American Indian'
           WHEN 4 THEN 'Chinese' WHEN 5 THEN 'Japanese' WHEN 6 THEN 'Hawaiian'
           WHEN 7 THEN 'Filipino' WHEN 18 THEN 'Asian Indian' WHEN 28 THEN 'Korean'
           WHEN 39 THEN 'Samaon' WHEN 48 THEN 'Vietnamese' ELSE 'Unknown' END AS race,
       CASE is_male WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END AS is_male_text
FROM births
