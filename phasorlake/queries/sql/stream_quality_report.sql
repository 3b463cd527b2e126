SELECT
    stream_id,
    endpoint_id,
    received,
    received - count(*) AS repeated,
    count(*) FILTER (f.destination = 'bad_sync') AS bad_sync,
    count(*) FILTER (f.destination = 'bad_length') AS bad_length,
    count(*) FILTER (f.destination = 'bad_crc') AS bad_crc,
    count(*) FILTER (f.destination = 'Config-2' AND num_pmu IS NULL) AS bad_config,
    count(*) FILTER (outcome = 'no_config') AS no_config,
    count(*) FILTER (outcome = 'bad_layout') AS bad_layout,
    count(num_pmu) AS configs,
    count(*) FILTER (outcome = 'record') AS records,
    count(*) FILTER (f.intact AND f.destination NOT IN ('Data', 'Config-2')) AS other_frames,
    (bad_sync + bad_length + bad_crc + bad_config + no_config + bad_layout) / count(*)
        AS reject_share
FROM distinct_frames f
LEFT JOIN configs c USING (stream_id, seq)
LEFT JOIN bound_frames USING (stream_id, seq)
JOIN (SELECT stream_id, count(*) AS received FROM frames GROUP BY ALL) USING (stream_id)
LEFT JOIN device_sessions USING (stream_id)
GROUP BY stream_id, endpoint_id, received
