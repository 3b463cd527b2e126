WITH channels AS (
    SELECT endpoint_id, place, pmu_index, channel_type, i::INTEGER AS channel_index, c
    FROM announcements
    JOIN announced_pmus USING (stream_id, seq),
        (VALUES ('phasor', phasor_channels), ('analog', analog_channels))
            kinds(channel_type, listed),
        unnest(listed) WITH ORDINALITY numbered(c, i)
)
SELECT
    endpoint_id, stream_id, seq, pmu_index, channel_type, channel_index,
    CASE WHEN o IS NULL THEN 'added' WHEN c IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.name AS old_name, c.name AS new_name,
    o.kind AS old_kind, c.kind AS new_kind,
    o.scale AS old_scale, c.scale AS new_scale
FROM channels
FULL JOIN (SELECT * EXCLUDE (c) REPLACE (place + 1 AS place), c AS o FROM channels)
    USING (endpoint_id, place, pmu_index, channel_type, channel_index)
JOIN announcements USING (endpoint_id, place)
WHERE place > 1 AND o IS DISTINCT FROM c
