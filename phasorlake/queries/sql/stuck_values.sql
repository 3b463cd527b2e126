SELECT
    pmu_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS samples, freq_hz
FROM (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY pmu_id ORDER BY time_us) AS stretch
    FROM (
        SELECT
            *,
            pause_us > 1000000
                OR freq_hz != lag(freq_hz) OVER (PARTITION BY pmu_id ORDER BY time_us)
                AS differs
        FROM samples
    )
)
GROUP BY pmu_id, stretch, freq_hz
HAVING count(*) >= 10
