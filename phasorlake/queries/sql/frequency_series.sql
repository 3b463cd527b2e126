SELECT stream_id, seq, event_time, freq_hz FROM pmu_rows WHERE pmu_index = 1
