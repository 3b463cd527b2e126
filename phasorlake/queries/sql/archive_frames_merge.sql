SELECT DISTINCT ON (pmu_id, event_time)
    pmu_id, event_time, received_at, stat, freq_hz, rocof_hz_s, stream_id
FROM (
    SELECT * FROM readings
    UNION ALL BY NAME
    SELECT pmu_id, event_time, received_at, stat, freq_hz, rocof_hz_s, stream_id, seq, pmu_index
    FROM pmu_rows
    JOIN device_sessions USING (stream_id)
    JOIN pmu_sites USING (endpoint_id, pmu_idcode)
    WHERE event_time IS NOT NULL
)
ORDER BY stream_id IS NOT NULL, received_at, stream_id, seq, pmu_index
