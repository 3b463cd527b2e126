-- The longest series of a PMU's readings without a pause of over 250 milliseconds.
SELECT
    pmu_id,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    count(*) AS reading_count,
    count(*) FILTER (trusted) AS trusted_count
FROM (
    SELECT *, count(*) FILTER (pause_us > 250000) OVER (PARTITION BY pmu_id ORDER BY time_us)
        AS spell
    FROM (
        SELECT *, time_us - lag(time_us) OVER (PARTITION BY pmu_id ORDER BY time_us) AS pause_us
        FROM distinct_readings
    )
)
GROUP BY pmu_id, spell
