SELECT
    stream_id,
    seq,
    row_number() OVER (PARTITION BY stream_id ORDER BY seq)::INTEGER AS frame_number,
    hex(frame) AS frame_hex
FROM distinct_frames
WHERE destination = 'Data'
QUALIFY frame_number <= 50
