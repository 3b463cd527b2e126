-- The bytes of each intact Config-2 frame that are left behind its first `done` blocks.
WITH RECURSIVE walk AS (
    SELECT stream_id, seq, b[19] * 256 + b[20] AS num_pmu, 0 AS done, b[21:] AS rest
    FROM distinct_frames
    WHERE destination = 'Config-2'
    UNION ALL
    SELECT stream_id, seq, num_pmu, done + 1, rest[
        31 + 20 * (rest[21] * 256 + rest[22] + rest[23] * 256 + rest[24])
        + 260 * (rest[25] * 256 + rest[26]):
    ]
    FROM walk
    WHERE done < num_pmu AND len(rest) >= 30
)
SELECT * FROM walk
