-- One row per stored box, labelled, with float values widened to double.
SELECT media_id, frame_idx, run_at, model_tag, box_idx, box.class_id AS class_id, c.label,
       CAST(box.confidence AS DOUBLE) AS confidence, CAST(box.x1 AS DOUBLE) AS x1,
       CAST(box.y1 AS DOUBLE) AS y1, CAST(box.x2 AS DOUBLE) AS x2, CAST(box.y2 AS DOUBLE) AS y2
FROM (SELECT media_id, frame_idx, timezone('UTC', run_at) AS run_at, model_tag,
             unnest(boxes) AS box, CAST(generate_subscripts(boxes, 1) - 1 AS INTEGER) AS box_idx
      FROM frame_detections) b
LEFT JOIN class_names c ON c.class_id = b.box.class_id
