SELECT Latitude AS lat, Longitude AS lon, ViolationType, Severity, "Timestamp"
FROM explored
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND ViolationType IS NOT NULL
  AND Severity IS NOT NULL AND "Timestamp" IS NOT NULL
