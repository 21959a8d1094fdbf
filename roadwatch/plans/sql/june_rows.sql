SELECT * FROM cleaned
WHERE Timestamp_clean >= TIMESTAMP '2024-06-01 00:00:00'
  AND Timestamp_clean < TIMESTAMP '2024-07-01 00:00:00'
