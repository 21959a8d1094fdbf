SELECT ThreeHourWindow, ViolationType, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY ThreeHourWindow) AS share
FROM featured GROUP BY ThreeHourWindow, ViolationType
