SELECT
    pmu_id,
    event_time,
    stretch_start,
    sum(if(event_time > stretch_start AND abs(rise) > pi(), -sign(rise), 0))
        OVER (PARTITION BY pmu_id, stretch_start ORDER BY event_time)::BIGINT AS turns,
    angle + 2 * pi() * turns AS unwrapped_rad
FROM (
    SELECT
        *,
        max(if(pause_us <= 1000000, NULL, event_time))
            OVER (PARTITION BY pmu_id ORDER BY event_time)
            AS stretch_start
    FROM (
        SELECT
            *,
            voltages[1].angle_rad AS angle,
            angle - lag(angle) OVER series AS rise,
            time_us - lag(time_us) OVER series AS pause_us
        FROM distinct_readings
        WHERE trusted AND isfinite(angle)
        WINDOW series AS (PARTITION BY pmu_id ORDER BY event_time)
    )
)
