-- Every PMU of every record with its settings, its raw values and its frequency in hertz.
SELECT
    * EXCLUDE (block, fields),
    ('0x' || block[1:4])::INTEGER AS stat,
    [
        if(len(f) = 8, unhex(f)::BIT::FLOAT::DOUBLE, ('0x' || f)::BIGINT) FOR f IN fields
    ] AS unsigned_values,
    list_transform(unsigned_values, lambda value, i: CASE
        WHEN len(fields[i]) = 8 OR value < 32768 THEN value
        WHEN polar AND i <= 2 * phasor_count AND i % 2 = 1 THEN value
        ELSE value - 65536
    END) AS numbers,
    numbers[:2 * phasor_count] AS phasor_numbers,
    [{a: numbers[2 * i + 1], b: numbers[2 * i + 2]} FOR i IN range(phasor_count)] AS phasors,
    numbers[2 * phasor_count + 1] AS freq,
    numbers[2 * phasor_count + 2] AS dfreq,
    numbers[2 * phasor_count + 3:] AS analogs,
    [('0x' || substr(block, 2 * i + 1, 4))::INTEGER FOR i IN range(digitals_at, size, 2)]
        AS digitals,
    if(freq_float, freq, nominal_hz + freq / 1000) AS freq_hz,
    if(freq_float, dfreq, dfreq / 100) AS rocof_hz_s
FROM (
    SELECT
        *,
        [
            substr(block, 2 * i + 1, if(phasor_float, 8, 4))
            FOR i IN range(2, freq_at, if(phasor_float, 4, 2))
        ] || [
            substr(block, 2 * i + 1, if(freq_float, 8, 4))
            FOR i IN range(freq_at, analogs_at, if(freq_float, 4, 2))
        ] || [
            substr(block, 2 * i + 1, if(analog_float, 8, 4))
            FOR i IN range(analogs_at, digitals_at, if(analog_float, 4, 2))
        ] AS fields
    FROM (
        SELECT
            p.* EXCLUDE (seq),
            r.seq,
            config_seq,
            event_time,
            received_at,
            hex(frame[data_at + 1:data_at + size]) AS block
        FROM records r
        JOIN announced_pmus p ON p.stream_id = r.stream_id AND p.seq = r.config_seq
    )
)
