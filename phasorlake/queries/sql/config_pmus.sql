SELECT
    stream_id, seq, pmu_index, station, pmu_idcode, freq_float, analog_float, phasor_float, polar,
    phasor_count, analog_count, digital_count, nominal_hz, cfg_count
FROM announced_pmus
