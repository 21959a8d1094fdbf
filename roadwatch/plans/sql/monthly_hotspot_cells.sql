WITH cells AS (SELECT Year, Month, LatGrid, LonGrid, count(*) AS count FROM featured GROUP BY ALL),
     stats AS (SELECT Year, Month, avg(count) AS mean, stddev_samp(count) AS std FROM cells GROUP BY ALL)
SELECT Year, Month, LatGrid, LonGrid, count, (count - mean) / std AS ZScore
FROM cells JOIN stats USING (Year, Month)
WHERE std IS NOT NULL AND std <> 0 AND (count - mean) / std > 2
