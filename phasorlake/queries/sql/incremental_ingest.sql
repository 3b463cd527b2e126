SELECT
    stream_id, seq, make_timestamp(epoch_us(d.received_at))::DATE AS received_date,
    d.outcome, d.config_seq, r.event_time, freq_hz
FROM bound_frames d
LEFT JOIN records r USING (stream_id, seq)
LEFT JOIN (SELECT * FROM pmu_rows WHERE pmu_index = 1) USING (stream_id, seq)
