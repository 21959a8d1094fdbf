SELECT event_date, ViolationType, count(*) AS count FROM featured GROUP BY ALL
