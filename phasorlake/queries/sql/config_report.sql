SELECT
    stream_id, seq, (before + i)::INTEGER AS field_position, f[1] AS field_key, f[2] AS field_value
FROM (
    SELECT stream_id, seq, 0 AS before, [
        ['FRAMESIZE', frame_size::TEXT],
        ['IDCODE', idcode::TEXT],
        ['SOC', soc::TEXT],
        ['FRACSEC', format('({},{})', time_quality, fraction)],
        ['TIME_BASE', time_base::TEXT],
        ['NUM_PMU', num_pmu::TEXT]
    ] AS fields
    FROM configs
    UNION ALL
    SELECT stream_id, seq, 12 * pmu_index - 6, list_transform([
        ['STN', station],
        ['IDCODE', pmu_idcode::TEXT],
        ['FORMAT', concat_ws(', ', freq_float, analog_float, phasor_float, polar)],
        ['PHNMR', phasor_count::TEXT],
        ['ANNMR', analog_count::TEXT],
        ['DGNMR', digital_count::TEXT],
        ['CHNAM', array_to_string([c.name FOR c IN phasor_channels || analog_channels], ', ')],
        ['PHUNIT', array_to_string(
            [format('({},{})', c.kind, c.scale) FOR c IN phasor_channels], ', '
        )],
        ['ANUNIT', array_to_string(
            [format('({},{})', c.kind, c.scale) FOR c IN analog_channels], ', '
        )],
        ['DIGUNIT', array_to_string(
            [format('({},{})', c.normal_mask, c.valid_mask) FOR c IN digital_channels], ', '
        )],
        ['FNOM', nominal_hz || ' Hz.'],
        ['CFGCNT', cfg_count::TEXT]
    ], lambda f: [pmu_index || '-' || f[1], coalesce(f[2], '')])
    FROM announced_pmus
    UNION ALL
    SELECT stream_id, seq, 6 + 12 * num_pmu, [['DATA_RATE', data_rate::TEXT]] FROM configs
), unnest(fields) WITH ORDINALITY listed(f, i)
