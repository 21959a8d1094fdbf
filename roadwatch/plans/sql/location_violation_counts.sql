SELECT LocationID, count(*) AS Total_Violations FROM cleaned GROUP BY LocationID
