SELECT
    pmu_id,
    min(event_time) AS start_time,
    max(event_time) AS end_time,
    side,
    count(*) AS samples,
    first(freq_hz ORDER BY abs(deviation_hz) DESC, event_time) AS extreme_hz,
    first(event_time ORDER BY abs(deviation_hz) DESC, event_time) AS extreme_time
FROM (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY pmu_id ORDER BY time_us) AS excursion
    FROM (
        SELECT
            *,
            CASE WHEN deviation_hz > 0.2 THEN 'high' WHEN deviation_hz < -0.2 THEN 'low' ELSE '' END
                AS side,
            pause_us > 1000000 OR side != lag(side) OVER (PARTITION BY pmu_id ORDER BY time_us)
                AS differs
        FROM samples
    )
)
WHERE side != ''
GROUP BY pmu_id, excursion, side
