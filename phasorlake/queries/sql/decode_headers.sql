SELECT
    stream_id, seq, frame_size, idcode, soc, time_quality, fraction,
    b[14]::INTEGER AS legacy_quality,
    (((b[11] - if(b[11] > 127, 256, 0)) * 256 + b[12]) * 256 + b[13])::INTEGER AS legacy_fraction
FROM checked_frames
WHERE intact
