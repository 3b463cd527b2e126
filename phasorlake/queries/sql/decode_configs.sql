SELECT
    stream_id, seq, frame_size, idcode, soc, time_quality, fraction, time_base, num_pmu, data_rate,
    coalesce(list({
        station: station,
        pmu_idcode: pmu_idcode,
        freq_float: freq_float,
        analog_float: analog_float,
        phasor_float: phasor_float,
        polar: polar,
        nominal_hz: nominal_hz,
        cfg_count: cfg_count,
        phasors: phasor_channels,
        analogs: analog_channels,
        digitals: digital_channels
    } ORDER BY pmu_index) FILTER (pmu_index > 0), []) AS pmus
FROM configs
LEFT JOIN announced_pmus USING (stream_id, seq)
GROUP BY ALL
