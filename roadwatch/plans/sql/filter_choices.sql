SELECT * FROM (
  SELECT DISTINCT 'ViolationType' AS column_name, ViolationType AS value FROM cleaned WHERE ViolationType IS NOT NULL
  UNION
  SELECT DISTINCT 'Severity', Severity FROM cleaned WHERE Severity IS NOT NULL)
ORDER BY column_name, value COLLATE "C"
