-- Every PMU block of every configuration, with the place and size of its values in a data frame.
SELECT
    * EXCLUDE (names, units),
    [
        {
            name: names[i],
            kind: if(units[i] >> 24 = 0, 'V', 'I'),
            scale: if(phasor_float, 0, units[i] % 16777216)::INTEGER
        }
        FOR i IN generate_series(1, phasor_count)
    ] AS phasor_channels,
    [
        {
            name: names[i],
            kind: coalesce(['PoW', 'RMS', 'Peak'][(units[i] >> 24) + 1], 'Other'),
            scale: ((units[i] + 8388608) % 16777216 - 8388608)::INTEGER
        }
        FOR i IN generate_series(phasor_count + 1, scaled)
    ] AS analog_channels,
    [
        {
            names: names[scaled + 16 * i - 15:scaled + 16 * i],
            normal_mask: (units[scaled + i] >> 16)::INTEGER,
            valid_mask: (units[scaled + i] % 65536)::INTEGER
        }
        FOR i IN generate_series(1, digital_count)
    ] AS digital_channels,
    (14 + sum(size) OVER (PARTITION BY stream_id, seq ORDER BY pmu_index) - size)::INTEGER
        AS data_at
FROM (
    SELECT
        * EXCLUDE (rest, text),
        (rest[17] * 256 + rest[18])::INTEGER AS pmu_idcode,
        rest[20] & 8 > 0 AS freq_float,
        rest[20] & 4 > 0 AS analog_float,
        rest[20] & 2 > 0 AS phasor_float,
        rest[20] & 1 > 0 AS polar,
        (rest[21] * 256 + rest[22])::INTEGER AS phasor_count,
        (rest[23] * 256 + rest[24])::INTEGER AS analog_count,
        (rest[25] * 256 + rest[26])::INTEGER AS digital_count,
        phasor_count + analog_count AS scaled,
        26 + 16 * scaled + 256 * digital_count AS units_at,
        units_at + 4 * (scaled + digital_count) AS units_end,
        trim(text[1:16], padding) AS station,
        [trim(text[i + 1:i + 16], padding) FOR i IN range(26, units_at, 16)] AS names,
        [
            ((rest[i + 1] * 256 + rest[i + 2]) * 256 + rest[i + 3]) * 256 + rest[i + 4]
            FOR i IN range(units_at, units_end, 4)
        ] AS units,
        if(rest[units_end + 2] % 2 = 1, 50, 60) AS nominal_hz,
        (rest[units_end + 3] * 256 + rest[units_end + 4])::INTEGER AS cfg_count,
        2 + phasor_count * if(phasor_float, 8, 4) AS freq_at,
        freq_at + if(freq_float, 8, 4) AS analogs_at,
        analogs_at + analog_count * if(analog_float, 4, 2) AS digitals_at,
        digitals_at + 2 * digital_count AS size
    FROM (
        SELECT
            stream_id,
            seq,
            done + 1 AS pmu_index,
            rest,
            array_to_string([chr(byte::INTEGER) FOR byte IN rest], '') AS text,
            array_to_string([chr(code::INTEGER) FOR code IN range(33)], '') AS padding
        FROM config_walk w
        SEMI JOIN configs USING (stream_id, seq)
        WHERE done < num_pmu
    )
)
