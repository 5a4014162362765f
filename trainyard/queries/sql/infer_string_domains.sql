SELECT split, feature, value
FROM $list_strings
QUALIFY count(*) OVER (PARTITION BY split, feature) <= 100
