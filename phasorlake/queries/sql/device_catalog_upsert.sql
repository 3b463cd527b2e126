SELECT
    endpoint_id, pmu_idcode, stream_id, seq, pmu_index, station, nominal_hz, cfg_count,
    phasor_count, analog_count, digital_count, data_rate,
    min(opened_at) OVER same_pmu AS first_seen,
    max(opened_at) OVER same_pmu AS last_seen
FROM announcements
JOIN announced_pmus USING (stream_id, seq)
WINDOW same_pmu AS (PARTITION BY endpoint_id, pmu_idcode)
QUALIFY row_number() OVER (same_pmu ORDER BY place DESC, pmu_index) = 1
