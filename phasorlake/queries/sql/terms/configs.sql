-- The Config-2 frames whose fields fill their body exactly.
SELECT
    f.*,
    ((b[16] * 256 + b[17]) * 256 + b[18])::INTEGER AS time_base,
    num_pmu::INTEGER AS num_pmu,
    (rest[1] * 256 + rest[2] - if(rest[1] > 127, 65536, 0))::INTEGER AS data_rate
FROM distinct_frames f
JOIN config_walk USING (stream_id, seq)
WHERE done = num_pmu AND len(rest) = 4
