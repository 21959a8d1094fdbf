SELECT ViolationType, count(*) AS Count, count(*) / sum(count(*)) OVER () AS Share
FROM explored WHERE ViolationType IS NOT NULL
GROUP BY ViolationType ORDER BY Count DESC, ViolationType
