WITH earliest AS (
    SELECT DISTINCT ON (stream_id)
        stream_id, seq, num_pmu, phasor_count, analog_count, digital_count
    FROM configs
    LEFT JOIN announced_pmus USING (stream_id, seq)
    ORDER BY seq, pmu_index
), taken AS (
    SELECT d.stream_id, d.seq, outcome
    FROM bound_frames d
    JOIN earliest e ON d.stream_id = e.stream_id AND d.seq > e.seq
    QUALIFY row_number() OVER (PARTITION BY d.stream_id ORDER BY d.seq) <= 50
)
SELECT
    e.stream_id, e.seq AS config_seq, num_pmu, e.phasor_count, e.analog_count, e.digital_count,
    count(t.seq) AS frames_read,
    count(*) FILTER (outcome = 'record') AS frames_decoded,
    max(t.seq) AS last_seq,
    min(freq_hz) AS min_freq_hz,
    max(freq_hz) AS max_freq_hz
FROM earliest e
LEFT JOIN taken t USING (stream_id)
LEFT JOIN pmu_rows p
    ON p.stream_id = t.stream_id AND p.seq = t.seq AND pmu_index = 1 AND isfinite(freq_hz)
GROUP BY ALL
