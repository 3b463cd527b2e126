SELECT
    stream_id, seq, pmu_index, i::INTEGER AS channel_index, c.name AS channel_name, c.kind,
    event_time, freq_hz, rocof_hz_s,
    if(polar, x * cos(y), x) AS re,
    if(polar, x * sin(y), y) AS im,
    if(polar, x, sqrt(x * x + y * y)) AS magnitude,
    if(polar, y, atan2(if(y = 0, 0, y), if(x = 0, 0, x))) AS angle_rad
FROM (
    SELECT
        *,
        isfinite(p.a) AND isfinite(p.b) AS usable,
        CASE WHEN NOT phasor_float THEN p.a * c.scale / 1e5 WHEN usable THEN p.a END AS x,
        CASE
            WHEN NOT phasor_float THEN if(polar, p.b / 1e4, p.b * c.scale / 1e5)
            WHEN usable THEN p.b
        END AS y
    FROM (
        SELECT
            *,
            generate_subscripts(phasors, 1) AS i,
            unnest(phasors) AS p,
            unnest(phasor_channels) AS c
        FROM pmu_rows
    )
)
