SELECT pmu_id, event_time, received_at, stat, freq_hz, good_time, good_freq_hz
FROM (SELECT DISTINCT ON (pmu_id) * FROM readings ORDER BY event_time DESC)
LEFT JOIN (
    SELECT pmu_id, max(event_time) AS good_time, arg_max(freq_hz, event_time) AS good_freq_hz
    FROM samples
    GROUP BY ALL
) USING (pmu_id)
