SELECT split, feature, bucket,
       sorted[greatest((bucket * n + 9) // 10, 1)] AS low,
       sorted[((bucket + 1) * n + 9) // 10] AS high,
       n / 10 AS sample_count
FROM (SELECT split, feature, list(length ORDER BY length) AS sorted, count(*) AS n,
             unnest(range(10)) AS bucket
      FROM $list_lengths
      WHERE length IS NOT NULL
      GROUP BY split, feature)
