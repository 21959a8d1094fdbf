SELECT CAST(date_trunc('week', Timestamp_clean) AS DATE) AS week_start, ViolationType, Severity,
       count(*) AS count
FROM cleaned GROUP BY ALL
