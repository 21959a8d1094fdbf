-- The standard exploration view with the parsed time and chart columns.
SELECT ViolationID, VehicleID, ViolationType, Severity, Timestamp_clean AS "Timestamp",
       LocationID, Latitude, Longitude, received_at, source_file, Timestamp_clean,
       CAST(hour(Timestamp_clean) AS INTEGER) AS Hour, dayname(Timestamp_clean) AS DayOfWeek
FROM cleaned
WHERE Timestamp_clean >= TIMESTAMP '2024-02-01 00:00:00'
  AND Timestamp_clean <= TIMESTAMP '2024-03-31 00:00:00'
  AND ViolationType IN ('Overspeeding', 'Signal Jump', 'No Helmet')
