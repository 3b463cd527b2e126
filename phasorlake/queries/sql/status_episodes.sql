SELECT
    stream_id,
    pmu_index,
    flag,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    count(*) AS record_count,
    first(event_time ORDER BY seq) AS start_time,
    last(event_time ORDER BY seq) AS end_time,
    bool_or(is_last) AS still_open
FROM (
    SELECT
        stream_id, pmu_index, flag, seq, event_time,
        stat & mask > 0 AS is_on,
        count(*) FILTER (stat & mask = 0) OVER series AS episode,
        lead(seq) OVER series IS NULL AS is_last
    FROM pmu_rows,
        (VALUES ('data_error', 49152), ('sync_lost', 8192), ('triggered', 2048)) flags(flag, mask)
    WINDOW series AS (PARTITION BY stream_id, pmu_index, flag ORDER BY seq)
)
WHERE is_on
GROUP BY stream_id, pmu_index, flag, episode
