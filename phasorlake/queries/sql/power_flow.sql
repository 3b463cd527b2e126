SELECT
    line_id,
    make_timestamptz(epoch_us(date_trunc('minute', make_timestamp(time_us)))) AS minute_start,
    count(*) AS reading_count,
    avg(mw) AS mean_mw,
    avg(mvar) AS mean_mvar,
    max(sqrt(mw * mw + mvar * mvar)) AS peak_mva
FROM (
    SELECT
        pmu_id,
        time_us,
        sum(v.magnitude * i.magnitude * cos(v.angle_rad - i.angle_rad)) / 1e6 AS mw,
        sum(v.magnitude * i.magnitude * sin(v.angle_rad - i.angle_rad)) / 1e6 AS mvar
    FROM (SELECT *, unnest(voltages[1:3]) AS v, unnest(currents[1:3]) AS i FROM distinct_readings)
    WHERE trusted AND isfinite(v.magnitude) AND isfinite(v.angle_rad)
        AND isfinite(i.magnitude) AND isfinite(i.angle_rad)
    GROUP BY ALL
    HAVING count(*) = 3
)
JOIN grid_lines ON from_pmu = pmu_id AND metered
GROUP BY ALL
