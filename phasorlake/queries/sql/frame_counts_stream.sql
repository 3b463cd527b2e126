SELECT
    make_timestamptz(epoch_us(date_trunc('second', make_timestamp(epoch_us(received_at)))))
        AS window_start,
    count(*) AS frame_count,
    count(*) FILTER (destination = 'Data') AS data_frames,
    count(*) FILTER (NOT intact) AS damaged_frames,
    count(DISTINCT stream_id) AS stream_count,
    coalesce(sum(octet_length(frame)), 0)::BIGINT AS byte_count
FROM distinct_frames
GROUP BY ALL
