SELECT ViolationType, Severity, count(*) AS count FROM cleaned GROUP BY ALL
