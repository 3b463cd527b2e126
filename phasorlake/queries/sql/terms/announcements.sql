-- The configurations of known sessions, numbered per endpoint.
SELECT
    c.*,
    endpoint_id,
    opened_at,
    row_number() OVER (PARTITION BY endpoint_id ORDER BY opened_at, stream_id, seq) AS place
FROM configs c
JOIN device_sessions USING (stream_id)
