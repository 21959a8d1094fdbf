WITH top AS (
  SELECT CAST(row_number() OVER (ORDER BY violations DESC, VehicleID ASC) AS INTEGER) AS rank, VehicleID
  FROM (SELECT VehicleID, count(*) AS violations FROM cleaned WHERE VehicleID IS NOT NULL GROUP BY VehicleID)
  ORDER BY rank LIMIT 20)
SELECT top.rank, c.VehicleID, c.LocationID, CAST(hour(c.Timestamp_clean) AS INTEGER) AS Hour, count(*) AS count
FROM cleaned c JOIN top USING (VehicleID)
GROUP BY ALL
