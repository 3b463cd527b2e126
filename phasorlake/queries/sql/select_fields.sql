SELECT
    stream_id,
    seq,
    soc,
    one.stat AS pmu1_stat,
    one.freq AS pmu1_freq,
    one.digitals AS pmu1_digital,
    two.phasor_numbers AS pmu2_phasors,
    two.freq AS pmu2_freq,
    two.analogs AS pmu2_analog
FROM records
LEFT JOIN (SELECT * FROM pmu_rows WHERE pmu_index = 1) one USING (stream_id, seq)
LEFT JOIN (SELECT * FROM pmu_rows WHERE pmu_index = 2) two USING (stream_id, seq)
