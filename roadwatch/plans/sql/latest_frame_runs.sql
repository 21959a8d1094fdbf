SELECT media_id, frame_idx, timezone('UTC', run_at) AS run_at, model_tag,
       CAST(len(boxes) AS INTEGER) AS box_count
FROM (SELECT *, row_number() OVER (PARTITION BY media_id, frame_idx
                                   ORDER BY run_at DESC, model_tag COLLATE "C" DESC) AS rn
      FROM frame_detections)
WHERE rn = 1
