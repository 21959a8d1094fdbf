SELECT avg(count) AS mean, stddev_samp(count) AS std
FROM (SELECT LatGrid, LonGrid, count(*) AS count FROM featured GROUP BY ALL)
