SELECT LatGrid, LonGrid, count(*) AS count FROM featured GROUP BY ALL
