WITH
    period AS (SELECT max(received_at) - INTERVAL 48 HOUR AS cutoff FROM frames),
    announced AS (SELECT stream_id, seq FROM distinct_frames WHERE destination = 'Config-2'),
    in_force AS (
        SELECT DISTINCT c.stream_id, c.seq, 'in_force' AS reason
        FROM distinct_frames d
        ASOF JOIN announced c ON d.stream_id = c.stream_id AND d.seq > c.seq
        WHERE d.destination = 'Data' AND d.received_at >= (SELECT cutoff FROM period)
    ),
    latest AS (
        SELECT stream_id, max(seq) AS seq, 'latest' AS reason
        FROM announced
        WHERE stream_id NOT IN (
            SELECT stream_id FROM device_sessions WHERE closed_at < (SELECT cutoff FROM period)
        )
        GROUP BY stream_id
    )
SELECT
    stream_id,
    seq,
    received_at,
    make_timestamp(epoch_us(received_at))::DATE AS received_date,
    if(
        received_at >= (SELECT cutoff FROM period),
        'recent',
        coalesce(in_force.reason, latest.reason)
    ) AS kept_as,
    hex(frame) AS frame_hex
FROM distinct_frames
LEFT JOIN in_force USING (stream_id, seq)
LEFT JOIN latest USING (stream_id, seq)
WHERE kept_as IS NOT NULL
