-- Cleaned violation rows: zero-padded wall-clock time that exists, one of the
-- nine offence names, coordinates in range; NULL severity becomes Unknown.
SELECT ViolationID, VehicleID, ViolationType,
       COALESCE(Severity, 'Unknown') AS Severity,
       "Timestamp", LocationID, Latitude, Longitude,
       timezone('UTC', received_at) AS received_at, source_file,
       try_strptime("Timestamp", '%Y-%m-%d %H:%M:%S') AS Timestamp_clean
FROM violation_records
WHERE regexp_full_match("Timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime("Timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND ViolationType IN ('Speeding', 'Red Light', 'Parking', 'Wrong Lane', 'Overspeeding',
                        'Signal Jump', 'No Helmet', 'Seat Belt Violation', 'Wrong Parking')
  AND Latitude BETWEEN -90 AND 90
  AND Longitude BETWEEN -180 AND 180
