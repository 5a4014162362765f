SELECT model_id, slice[1] AS slice_spec, slice[2] AS first_value, slice[3] AS second_value,
       count(*) AS example_count, sum(label)::BIGINT AS positive_count
FROM (SELECT *, unnest([
          ['Overall', '', ''],
          ['trip_start_hour', trip_start_hour::VARCHAR, ''],
          ['company', company, ''],
          ['trip_start_day,trip_start_hour', trip_start_day::VARCHAR, trip_start_hour::VARCHAR],
          ['company,payment_type', company, payment_type]
      ]) AS slice FROM $predictions)
WHERE first_value IS NOT NULL AND second_value IS NOT NULL
GROUP BY ALL
