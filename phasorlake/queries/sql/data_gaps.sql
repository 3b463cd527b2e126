SELECT stream_id, gap_start, gap_end, data_rate, (periods - 1)::BIGINT AS missing_frames
FROM (
    SELECT
        stream_id,
        data_rate,
        event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY stream_id ORDER BY event_time) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start))::HUGEINT * greatest(data_rate, 1) AS span,
        1000000::BIGINT * greatest(-data_rate, 1) AS period,
        (2 * span + period) // (2 * period) AS periods
    FROM (
        SELECT stream_id, event_time, arg_min(data_rate, seq) AS data_rate
        FROM records
        WHERE event_time IS NOT NULL
        GROUP BY ALL
    )
)
WHERE data_rate != 0 AND periods >= 2
