SELECT
    stream_id, seq, pmu_index,
    generate_subscripts(phasors, 1)::INTEGER AS channel_index,
    polar,
    phasor_float AS is_float,
    unnest(phasors, recursive := true)
FROM pmu_rows
