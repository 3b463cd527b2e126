-- Every reading once, with whether it is trusted and whether it is a frequency sample.
SELECT DISTINCT ON (pmu_id, event_time)
    *,
    epoch_us(event_time) AS time_us,
    make_timestamptz(time_us - (time_us % 1000000 + 1000000) % 1000000) AS second_start,
    make_timestamp(time_us)::DATE AS event_date,
    coalesce(stat & 57344 = 0, false) AS trusted,
    coalesce(trusted AND isfinite(freq_hz), false) AS is_sample
FROM readings
