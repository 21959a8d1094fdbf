SELECT Hour, count(*) AS Total_Violations FROM featured GROUP BY Hour
