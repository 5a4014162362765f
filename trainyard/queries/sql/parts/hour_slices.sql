-- Each prediction once overall and once in the slice of its hour.
SELECT *, 'Overall' AS slice_column, '' AS slice_value FROM $predictions
UNION ALL
SELECT *, 'trip_start_hour', trip_start_hour::VARCHAR FROM $predictions
WHERE trip_start_hour IS NOT NULL
