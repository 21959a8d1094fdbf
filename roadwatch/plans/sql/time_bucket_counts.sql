SELECT ThreeHourWindow, count(*) AS count FROM featured GROUP BY ThreeHourWindow
