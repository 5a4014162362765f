WITH rules AS (
    SELECT feature, count(length) = count(*) AS required, min(length) AS shortest,
           max(length) AS longest
    FROM $list_lengths
    WHERE split = 'train'
    GROUP BY feature
)
SELECT example_id, feature,
       CASE WHEN required AND length IS NULL THEN 'missing'
            WHEN required AND shortest = longest AND longest > 0 AND length <> longest
                THEN 'wrong_length'
            WHEN longest = 1 AND length > 1 THEN 'too_many_values' END AS violation,
       length AS num_values
FROM $list_lengths JOIN rules USING (feature)
WHERE split = 'eval' AND violation IS NOT NULL
