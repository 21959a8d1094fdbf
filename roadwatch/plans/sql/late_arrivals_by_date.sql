SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 86400) AS late_rows, max(delay) AS max_delay_seconds
FROM (SELECT event_date,
             CAST(floor((epoch_us(received_at) - epoch_us(Timestamp_clean)) / 1000000) AS BIGINT) AS delay
      FROM featured)
GROUP BY event_date
