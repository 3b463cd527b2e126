SELECT
    grid_area,
    event_time,
    make_timestamptz(closes_us) AS closes_at,
    count(*) FILTER (in_time) AS on_time,
    count(*) FILTER (NOT in_time) AS late,
    (SELECT count(*) FROM pmu_sites s WHERE s.grid_area = r.grid_area) - count(*) AS absent,
    median(freq_hz) FILTER (in_time AND is_sample) AS median_hz,
    max(freq_hz) FILTER (in_time AND is_sample) - min(freq_hz) FILTER (in_time AND is_sample)
        AS spread_hz
FROM (
    SELECT
        *,
        min(epoch_us(received_at)) OVER (PARTITION BY grid_area, event_time) + 100000 AS closes_us,
        epoch_us(received_at) <= closes_us AS in_time
    FROM distinct_readings
    JOIN pmu_sites USING (pmu_id)
    WHERE grid_area IS NOT NULL
) r
GROUP BY grid_area, event_time, closes_us
