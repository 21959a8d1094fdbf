SELECT Hour, count(*) AS Count FROM explored GROUP BY Hour ORDER BY Hour
