SELECT
    stream_id,
    seq,
    unnest(['FRAMESIZE', 'IDCODE', 'SOC', 'FRACSEC']) AS field_key,
    unnest([[frame_size], [idcode], [soc], [time_quality, fraction]]::DOUBLE[][]) AS field_values
FROM records
UNION ALL
SELECT
    stream_id,
    seq,
    pmu_index || '-' || unnest(['STAT', 'PHASORS', 'FREQ', 'DFREQ', 'ANALOG', 'DIGITAL']),
    unnest([[stat], phasor_numbers, [freq], [dfreq], analogs, digitals])
FROM pmu_rows
