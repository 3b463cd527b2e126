SELECT
    stream_id, seq, pmu_index, config_seq, pmu_idcode, station, stat,
    [p.a FOR p IN phasors] AS phasor_a,
    [p.b FOR p IN phasors] AS phasor_b,
    freq, dfreq, analogs, digitals
FROM pmu_rows
