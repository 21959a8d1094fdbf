SELECT ViolationType,
       count(*) FILTER (WHERE Weekend = 1) AS weekend_count,
       count(*) FILTER (WHERE Weekend = 0) AS weekday_count,
       (count(*) FILTER (WHERE Weekend = 1)) / count(*) AS weekend_share
FROM featured GROUP BY ViolationType
