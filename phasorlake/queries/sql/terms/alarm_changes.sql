-- The samples that change their PMU's alarm state.
SELECT
    pmu_id,
    event_time,
    freq_hz,
    lag(new_state, 1, 'normal') OVER (PARTITION BY pmu_id ORDER BY event_time) AS old_state,
    new_state
FROM (
    SELECT *, coalesce(last_value(CASE
        WHEN deviation_hz > 0.2 THEN 'high'
        WHEN deviation_hz < -0.2 THEN 'low'
        WHEN abs(deviation_hz) <= 0.1 THEN 'normal'
    END IGNORE NULLS) OVER (PARTITION BY pmu_id ORDER BY event_time), 'normal') AS new_state
    FROM samples
)
QUALIFY old_state != new_state
