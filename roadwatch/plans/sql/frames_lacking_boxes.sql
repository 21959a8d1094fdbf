SELECT f.media_id, f.frame_idx, d.media_id IS NOT NULL AS has_run
FROM (SELECT DISTINCT media_id, frame_idx FROM video_frames) f
LEFT JOIN (SELECT media_id, frame_idx, bool_or(coalesce(len(boxes) > 0, false)) AS has_box
           FROM frame_detections GROUP BY ALL) d USING (media_id, frame_idx)
WHERE NOT coalesce(d.has_box, false)
