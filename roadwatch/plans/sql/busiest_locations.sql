SELECT LocationID, count(*) AS Total_Violations FROM cleaned GROUP BY LocationID
ORDER BY Total_Violations DESC, LocationID ASC NULLS LAST LIMIT 5
