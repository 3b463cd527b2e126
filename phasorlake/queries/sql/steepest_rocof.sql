SELECT
    grid_area,
    row_number() OVER (
        PARTITION BY grid_area ORDER BY abs(slope_hz_s) DESC, event_time, pmu_id
    )::INTEGER AS place,
    pmu_id,
    event_time,
    slope_hz_s
FROM (
    SELECT s.grid_area, s.pmu_id, s.event_time, (s.freq_hz - earlier.freq_hz) / 0.5 AS slope_hz_s
    FROM samples s
    JOIN samples earlier ON earlier.pmu_id = s.pmu_id AND earlier.time_us = s.time_us - 500000
    WHERE s.grid_area IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY s.pmu_id, date_trunc('minute', make_timestamp(s.time_us))
        ORDER BY abs(slope_hz_s) DESC, s.event_time
    )
)
QUALIFY place <= 10
