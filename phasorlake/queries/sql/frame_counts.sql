SELECT
    stream_id,
    make_timestamptz(epoch_us(event_time) // 1000000 * 1000000) AS window_start,
    count(*) AS frame_count
FROM records
WHERE len(block_offsets) > 0 AND event_time IS NOT NULL
GROUP BY ALL
