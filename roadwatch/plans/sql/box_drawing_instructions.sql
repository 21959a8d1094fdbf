SELECT media_id, frame_idx, run_at, model_tag, box_idx,
       CAST(trunc(x1) AS INTEGER) AS ix1, CAST(trunc(y1) AS INTEGER) AS iy1,
       CAST(trunc(x2) AS INTEGER) AS ix2, CAST(trunc(y2) AS INTEGER) AS iy2,
       label || ' ' || printf('%.2f', confidence) AS caption,
       CAST(trunc(x1) AS INTEGER) AS anchor_x, CAST(trunc(y1) AS INTEGER) - 10 AS anchor_y
FROM boxes
