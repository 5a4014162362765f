SELECT split, feature,
       count(*) - count(value) AS num_missing,
       count(value) AS num_non_missing,
       count(DISTINCT value) AS num_unique,
       avg(strlen(value)) AS avg_length
FROM $trip_strings
GROUP BY split, feature
