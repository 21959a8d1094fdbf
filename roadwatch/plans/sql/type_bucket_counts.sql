SELECT ViolationType, ThreeHourWindow, count(*) AS count FROM featured GROUP BY ALL
