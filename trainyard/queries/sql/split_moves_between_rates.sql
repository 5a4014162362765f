SELECT CASE WHEN chance >= 1e-4 THEN 'out' WHEN chance > 1e-4 * 0.75 THEN 'eval' ELSE 'train' END
           AS split_small,
       CASE WHEN chance >= 1e-1 THEN 'out' WHEN chance > 1e-1 * 0.75 THEN 'eval' ELSE 'train' END
           AS split_large,
       split AS split_full,
       count(*) AS trips,
       count(DISTINCT unique_key) AS distinct_keys
FROM $split_trips
GROUP BY ALL
