SELECT media_id, frame_idx, image.height AS height, image.width AS width,
       image.nChannels AS n_channels, CAST(octet_length(image.data) AS BIGINT) AS byte_count,
       coalesce(image.height > 0 AND image.width > 0 AND image.nChannels > 0
                AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels,
                false) AS is_valid
FROM video_frames
