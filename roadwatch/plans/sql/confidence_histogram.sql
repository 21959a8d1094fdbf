SELECT label, CAST(least(greatest(floor(confidence * 10), 0), 9) AS INTEGER) AS bucket, count(*) AS boxes
FROM boxes WHERE confidence IS NOT NULL AND NOT isnan(confidence)
GROUP BY ALL
