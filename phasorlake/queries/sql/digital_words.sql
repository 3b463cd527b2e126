SELECT
    stream_id, seq, pmu_index, i::INTEGER AS word_index, word,
    xor(word, c.normal_mask) & c.valid_mask AS abnormal_bits
FROM (
    SELECT
        *,
        generate_subscripts(digitals, 1) AS i,
        unnest(digitals) AS word,
        unnest(digital_channels) AS c
    FROM pmu_rows
)
