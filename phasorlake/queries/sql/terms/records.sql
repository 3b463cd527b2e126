-- The data frames that fit their configuration, with their event time.
SELECT
    *,
    make_timestamptz(
        soc * 1000000 + (fraction * 1000000::BIGINT + time_base // 2) // nullif(time_base, 0)
    ) AS event_time
FROM bound_frames
WHERE outcome = 'record'
