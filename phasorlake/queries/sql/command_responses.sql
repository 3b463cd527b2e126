SELECT
    command_id, c.endpoint_id, command, stream_id, seq,
    epoch_us(received_at) - epoch_us(issued_at) AS delay_us
FROM commands c
LEFT JOIN (SELECT * FROM distinct_frames JOIN device_sessions USING (stream_id)) f
    ON f.endpoint_id = c.endpoint_id
    AND destination = ['Header', 'Config-1', 'Config-2', 'Config-3'][command::BIGINT - 2]
    AND epoch_us(received_at) - epoch_us(issued_at) BETWEEN 0 AND 2000000
WHERE issued_at IS NOT NULL AND command BETWEEN 3 AND 6
QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY received_at, stream_id, seq) = 1
