SELECT split, feature,
       row_number() OVER (PARTITION BY split, feature ORDER BY count(*) DESC, value DESC) AS rank,
       value,
       count(*) AS frequency
FROM $trip_strings
WHERE feature <> 'unique_key' AND value IS NOT NULL
GROUP BY split, feature, value
QUALIFY rank <= 20
