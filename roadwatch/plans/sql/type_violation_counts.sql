SELECT ViolationType, count(*) AS Total_Violations FROM cleaned GROUP BY ViolationType
