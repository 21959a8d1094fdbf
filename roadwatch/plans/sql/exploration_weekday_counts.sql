SELECT CAST(d.position AS INTEGER) AS position, d.DayOfWeek, c.Count
FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
             (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) d(position, DayOfWeek)
LEFT JOIN (SELECT DayOfWeek, count(*) AS Count FROM explored GROUP BY DayOfWeek) c USING (DayOfWeek)
ORDER BY d.position
