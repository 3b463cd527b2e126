-- Every intact data frame once, with the configuration in force and its outcome.
SELECT
    d.*,
    c.seq AS config_seq,
    time_base,
    data_rate,
    block_offsets,
    expected_size,
    CASE
        WHEN c.seq IS NULL THEN 'no_config'
        WHEN expected_size = d.frame_size THEN 'record'
        ELSE 'bad_layout'
    END AS outcome
FROM (SELECT * FROM distinct_frames WHERE destination = 'Data') d
ASOF LEFT JOIN (SELECT stream_id, seq FROM distinct_frames WHERE destination = 'Config-2') latest
    ON d.stream_id = latest.stream_id AND d.seq > latest.seq
LEFT JOIN (
    SELECT
        stream_id,
        seq,
        time_base,
        data_rate,
        coalesce(list(data_at ORDER BY pmu_index) FILTER (pmu_index > 0), []) AS block_offsets,
        (16 + coalesce(sum(size), 0))::INTEGER AS expected_size
    FROM configs
    LEFT JOIN announced_pmus USING (stream_id, seq)
    GROUP BY ALL
) c ON c.stream_id = latest.stream_id AND c.seq = latest.seq
