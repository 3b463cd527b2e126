SELECT
    pmu_id,
    resolution,
    make_timestamptz(epoch_us(date_trunc(resolution, make_timestamp(time_us)))) AS period_start,
    count(*) AS samples,
    min(freq_hz) AS min_hz,
    max(freq_hz) AS max_hz,
    avg(freq_hz) AS mean_hz,
    stddev_pop(freq_hz) AS stddev_hz,
    arg_max(freq_hz, event_time) AS last_hz
FROM (SELECT *, unnest(['second', 'minute', 'hour', 'day']) AS resolution FROM samples)
GROUP BY ALL
