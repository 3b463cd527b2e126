SELECT
    line_id,
    event_time,
    angle_deg,
    if(isfinite(near.freq_hz) AND isfinite(far.freq_hz), near.freq_hz - far.freq_hz, NULL)
        AS slip_hz
FROM line_angles
