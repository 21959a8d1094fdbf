WITH cells AS (SELECT LatGrid, LonGrid, count(*) AS count FROM featured GROUP BY ALL),
     stats AS (SELECT avg(count) AS mean, stddev_samp(count) AS std FROM cells),
     hot AS (SELECT LatGrid, LonGrid FROM cells, stats
             WHERE std IS NOT NULL AND std <> 0 AND (count - mean) / std > 2)
SELECT LatGrid, LonGrid, LocationID, count(*) AS count
FROM featured JOIN hot USING (LatGrid, LonGrid)
GROUP BY ALL
