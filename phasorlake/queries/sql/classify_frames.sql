SELECT
    stream_id,
    seq,
    destination AS frame_type,
    (b[2] % 16)::INTEGER AS version,
    CASE hex(frame[1:2])
        WHEN 'AA01' THEN 'Data'
        WHEN 'AA11' THEN 'Header'
        WHEN 'AA21' THEN 'Config-1'
        WHEN 'AA31' THEN 'Config-2'
        WHEN 'AA52' THEN 'Config-3'
        WHEN 'AA27' THEN 'Command'
        ELSE 'Error'
    END AS legacy_type
FROM checked_frames
WHERE intact
