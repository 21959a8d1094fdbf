SELECT CAST(min(Timestamp_clean) AS DATE) AS min_date, CAST(max(Timestamp_clean) AS DATE) AS max_date
FROM cleaned
