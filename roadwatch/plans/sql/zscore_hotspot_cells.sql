WITH cells AS (SELECT LatGrid, LonGrid, count(*) AS count FROM featured GROUP BY ALL),
     stats AS (SELECT avg(count) AS mean, stddev_samp(count) AS std FROM cells)
SELECT LatGrid, LonGrid, count, (count - mean) / std AS ZScore
FROM cells, stats
WHERE std IS NOT NULL AND std <> 0 AND (count - mean) / std > 2
