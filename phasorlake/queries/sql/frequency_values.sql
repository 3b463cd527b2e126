SELECT stream_id, seq, pmu_index, freq_float AS is_float, freq, dfreq FROM pmu_rows
