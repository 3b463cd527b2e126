SELECT
    stream_id,
    seq,
    soc,
    (b[15] * 256 + b[16])::INTEGER AS stat,
    [frame[i:i + 3]::BIT::FLOAT::DOUBLE FOR i IN range(17, 41, 4)] AS phasor_values,
    frame[41:44]::BIT::FLOAT::DOUBLE AS freq,
    frame[45:48]::BIT::FLOAT::DOUBLE AS dfreq
FROM checked_frames
WHERE destination = 'Data' AND frame_size = 50
