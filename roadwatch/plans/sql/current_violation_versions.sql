-- One current record per id: latest arrival, then landing file, then event
-- time; remaining ties to the smallest values, NULL last.
SELECT ViolationID, VehicleID, ViolationType, Severity, "Timestamp", LocationID, Latitude,
       Longitude, received_at, source_file, Timestamp_clean
FROM (SELECT *, row_number() OVER (
        PARTITION BY ViolationID
        ORDER BY received_at DESC, source_file COLLATE "C" DESC, Timestamp_clean DESC,
                 ViolationType COLLATE "C" ASC NULLS LAST, Severity COLLATE "C" ASC NULLS LAST,
                 LocationID COLLATE "C" ASC NULLS LAST, VehicleID COLLATE "C" ASC NULLS LAST,
                 Latitude ASC NULLS LAST, Longitude ASC NULLS LAST) AS rn
      FROM cleaned)
WHERE rn = 1
