SELECT
    *,
    epoch_us(outage_end) - epoch_us(outage_start) AS duration_us,
    (
        SELECT count(*)
        FROM device_sessions s
        WHERE s.endpoint_id = gaps.endpoint_id AND close_reason = 'refused'
            AND opened_at >= outage_start AND opened_at < outage_end
    ) AS failed_attempts
FROM (
    SELECT
        endpoint_id,
        max(greatest(opened_at, closed_at)) OVER (
            PARTITION BY endpoint_id ORDER BY opened_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS outage_start,
        opened_at AS outage_end
    FROM device_sessions
    WHERE close_reason IS DISTINCT FROM 'refused'
) gaps
WHERE outage_start < outage_end
