SELECT m.LocationID, v.violation_type, count(*) AS violations, count(DISTINCT m.camera_id) AS cameras
FROM violations v JOIN camera_media m USING (media_id)
GROUP BY ALL
