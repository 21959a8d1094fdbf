SELECT DISTINCT * FROM cleaned
