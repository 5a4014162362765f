SELECT split, feature,
       count(*) AS num_examples,
       count(*) - count(length) AS num_missing,
       count(length) AS num_non_missing,
       min(length) AS min_num_values,
       max(length) AS max_num_values,
       avg(length) AS avg_num_values,
       coalesce(sum(length), 0)::BIGINT AS tot_num_values
FROM $list_lengths
GROUP BY split, feature
