WITH levels AS (
    SELECT
        *,
        list_min([v.magnitude FOR v IN voltages IF isfinite(v.magnitude)]) / nominal_volts AS level
    FROM distinct_readings
    JOIN pmu_sites USING (pmu_id)
    WHERE trusted AND isfinite(nominal_volts) AND nominal_volts > 0
), paused AS (
    SELECT
        *,
        time_us - lag(time_us) OVER series AS pause_us,
        lead(time_us) OVER series - time_us AS next_pause_us
    FROM levels
    WHERE level IS NOT NULL
    WINDOW series AS (PARTITION BY pmu_id ORDER BY time_us)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (level >= 0.92 OR pause_us > 1000000)
            OVER (PARTITION BY pmu_id ORDER BY time_us) AS sag
    FROM paused
)
SELECT
    pmu_id,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    count(*) AS reading_count,
    min(level) AS lowest_level,
    coalesce(last(next_pause_us ORDER BY time_us) <= 1000000, false) AS recovered
FROM (
    SELECT * FROM numbered QUALIFY min(level) OVER (PARTITION BY pmu_id, sag ORDER BY time_us) < 0.9
)
GROUP BY pmu_id, sag
