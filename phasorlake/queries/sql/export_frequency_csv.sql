SELECT endpoint_id, stream_id, seq, pmu_index, station, event_time, freq_hz
FROM pmu_rows
LEFT JOIN device_sessions USING (stream_id)
