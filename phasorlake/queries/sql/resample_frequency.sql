SELECT pmu_id, event_time AS grid_time, freq_hz, false AS interpolated
FROM samples
WHERE time_us % 100000 = 0
UNION ALL
SELECT
    pmu_id,
    make_timestamptz(grid_us),
    freq_hz - (freq_hz - before_hz) * (time_us - grid_us) / pause_us,
    true
FROM (
    SELECT *, (time_us // 100000 - unnest(range(12))) * 100000 AS grid_us
    FROM (
        SELECT *, lag(freq_hz) OVER (PARTITION BY pmu_id ORDER BY time_us) AS before_hz FROM samples
    )
)
WHERE pause_us <= 1000000 AND grid_us > time_us - pause_us AND grid_us < time_us
