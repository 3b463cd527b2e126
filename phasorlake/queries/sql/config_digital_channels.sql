SELECT
    stream_id,
    seq,
    pmu_index,
    i::INTEGER AS word_index,
    (j - 1)::INTEGER AS bit_index,
    channel_name,
    (c.normal_mask >> bit_index) % 2 = 1 AS normal_state,
    (c.valid_mask >> bit_index) % 2 = 1 AS is_valid
FROM announced_pmus,
    unnest(digital_channels) WITH ORDINALITY words(c, i),
    unnest(c.names) WITH ORDINALITY inputs(channel_name, j)
