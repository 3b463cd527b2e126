SELECT
    stream_id, seq, pmu_index, i::INTEGER AS channel_index, c.name AS channel_name, c.kind, c.scale
FROM announced_pmus, unnest(analog_channels) WITH ORDINALITY channels(c, i)
