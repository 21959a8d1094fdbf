SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE reject_reason IS NULL) AS kept_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM reasons GROUP BY source_file
