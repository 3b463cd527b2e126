WITH words AS (
    SELECT
        stream_id, seq, pmu_index, event_time,
        generate_subscripts(digitals, 1)::INTEGER AS word_index,
        unnest(digitals) AS word,
        unnest(digital_channels) AS c
    FROM pmu_rows
    WHERE stat < 16384
)
SELECT
    stream_id, seq, pmu_index, word_index, bit_index::INTEGER AS bit_index,
    previous_seq, event_time,
    c.names[bit_index + 1] AS channel_name,
    (word >> bit_index) % 2 = 1 AS new_state,
    (word >> bit_index) % 2 = (c.normal_mask >> bit_index) % 2 AS back_to_normal
FROM (
    SELECT *, unnest(range(16)) AS bit_index
    FROM (
        SELECT *, lag(seq) OVER series AS previous_seq, lag(word) OVER series AS previous_word
        FROM words
        WINDOW series AS (PARTITION BY stream_id, pmu_index, word_index ORDER BY seq)
    )
)
WHERE ((xor(word, previous_word) & c.valid_mask) >> bit_index) % 2 = 1
