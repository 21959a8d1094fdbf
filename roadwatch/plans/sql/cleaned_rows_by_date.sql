SELECT ViolationID, VehicleID, ViolationType, Severity, "Timestamp", LocationID, Latitude,
       Longitude, received_at, source_file, Timestamp_clean, event_date
FROM featured
