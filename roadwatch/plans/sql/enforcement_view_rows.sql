SELECT * FROM cleaned
WHERE Timestamp_clean >= TIMESTAMP '2024-03-01 00:00:00'
  AND Timestamp_clean <= TIMESTAMP '2024-04-30 00:00:00'
  AND ViolationType IN ('Red Light', 'Speeding')
  AND Severity IN ('High', 'Unknown')
