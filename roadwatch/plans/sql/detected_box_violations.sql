SELECT media_id, frame_idx, run_at, model_tag, box_idx, 'no_helmet' AS violation_type,
       label AS object, confidence
FROM boxes WHERE label = 'person' AND confidence > 0.4
UNION ALL
SELECT media_id, frame_idx, run_at, model_tag, box_idx, 'vehicle_detected', label, confidence
FROM boxes WHERE label IN ('motorcycle', 'car', 'bus') AND confidence > 0.4
