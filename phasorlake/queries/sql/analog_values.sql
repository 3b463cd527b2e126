SELECT
    stream_id, seq, pmu_index,
    generate_subscripts(analogs, 1)::INTEGER AS channel_index,
    unnest([c.name FOR c IN analog_channels]) AS channel_name,
    unnest(analogs) AS analog_value
FROM pmu_rows
