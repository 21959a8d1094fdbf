SELECT CAST(row_number() OVER (ORDER BY violations DESC, VehicleID ASC) AS INTEGER) AS rank,
       VehicleID, violations, distinct_ids
FROM (SELECT VehicleID, count(*) AS violations, count(DISTINCT ViolationID) AS distinct_ids
      FROM cleaned WHERE VehicleID IS NOT NULL GROUP BY VehicleID)
ORDER BY rank LIMIT 20
