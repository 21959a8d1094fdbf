SELECT ViolationID, sum(n) AS rows, count(*) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT ViolationID, VehicleID, ViolationType, Severity, "Timestamp", LocationID, Latitude,
             Longitude, timezone('UTC', received_at) AS received_at, source_file, count(*) AS n
      FROM violation_records GROUP BY ALL)
GROUP BY ViolationID HAVING sum(n) >= 2
