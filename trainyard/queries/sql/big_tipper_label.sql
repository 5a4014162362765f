SELECT unique_key, coalesce(fare, 0) AS fare, coalesce(tips, 0) AS tips, label FROM $raw_trips
