-- First failed cleaning rule of each raw row (NULL when it passes).
SELECT ViolationID, VehicleID, ViolationType, Severity, "Timestamp", LocationID, Latitude,
       Longitude, timezone('UTC', received_at) AS received_at, source_file,
       CASE
         WHEN NOT coalesce(regexp_full_match("Timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                           AND try_strptime("Timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
           THEN 'bad_time'
         WHEN NOT coalesce(ViolationType IN ('Speeding', 'Red Light', 'Parking', 'Wrong Lane', 'Overspeeding',
                           'Signal Jump', 'No Helmet', 'Seat Belt Violation', 'Wrong Parking'), false)
           THEN 'bad_type'
         WHEN NOT coalesce(Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180, false)
           THEN 'bad_coordinates'
       END AS reject_reason
FROM violation_records
