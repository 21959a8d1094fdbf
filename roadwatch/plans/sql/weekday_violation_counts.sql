SELECT DayOfWeek, count(*) AS Total_Violations FROM featured GROUP BY DayOfWeek
