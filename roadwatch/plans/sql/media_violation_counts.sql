SELECT media_id, violation_type, count(*) AS violations, count(DISTINCT frame_idx) AS frames
FROM violations GROUP BY ALL
