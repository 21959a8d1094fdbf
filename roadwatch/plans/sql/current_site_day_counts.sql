-- Current violations per day, site and type.
SELECT CAST(Timestamp_clean AS DATE) AS event_date, LocationID, ViolationType, count(*) AS violations
FROM current_versions GROUP BY ALL
