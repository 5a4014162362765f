-- The frequency of each element of the string lists.
SELECT split, feature, value, count(*) AS frequency
FROM (SELECT split, feature, unnest(list) AS value
      FROM (SELECT split, payment_type, company, surcharges FROM $list_examples)
      UNPIVOT (list FOR feature IN (payment_type, company, surcharges)))
GROUP BY ALL
