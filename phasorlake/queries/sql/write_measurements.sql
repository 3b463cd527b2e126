SELECT
    stream_id, seq, pmu_index, pmu_idcode,
    make_timestamp(epoch_us(event_time))::DATE AS event_date,
    event_time, stat, freq_hz, rocof_hz_s
FROM pmu_rows
