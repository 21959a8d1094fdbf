WITH cells AS (SELECT ViolationType, LatGrid, LonGrid, count(*) AS count FROM featured GROUP BY ALL),
     stats AS (SELECT ViolationType, avg(count) AS mean, stddev_samp(count) AS std FROM cells GROUP BY ALL)
SELECT ViolationType, LatGrid, LonGrid, count, (count - mean) / std AS ZScore
FROM cells JOIN stats USING (ViolationType)
WHERE std IS NOT NULL AND std <> 0 AND (count - mean) / std > 2
