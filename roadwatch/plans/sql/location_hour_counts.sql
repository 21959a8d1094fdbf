SELECT LocationID, Hour, count(*) AS count FROM featured GROUP BY ALL
