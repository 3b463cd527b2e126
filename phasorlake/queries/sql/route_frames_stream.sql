SELECT
    stream_id,
    destination,
    count(*) AS frame_count,
    coalesce(sum(octet_length(frame)), 0)::BIGINT AS byte_count,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM distinct_frames
GROUP BY ALL
