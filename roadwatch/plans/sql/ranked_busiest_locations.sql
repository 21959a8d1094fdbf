SELECT CAST(row_number() OVER (ORDER BY Total_Violations DESC, LocationID ASC NULLS LAST) AS INTEGER) AS rank,
       LocationID, Total_Violations
FROM (SELECT LocationID, count(*) AS Total_Violations FROM cleaned GROUP BY LocationID)
ORDER BY rank LIMIT 10
