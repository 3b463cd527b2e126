WITH devices AS (
    SELECT DISTINCT ON (endpoint_id, pmu_idcode) endpoint_id, pmu_idcode, station, nominal_hz
    FROM (SELECT * FROM announcements QUALIFY place = max(place) OVER (PARTITION BY endpoint_id))
    JOIN announced_pmus USING (stream_id, seq)
    ORDER BY pmu_index
)
SELECT
    endpoint_id,
    pmu_idcode,
    CASE
        WHEN pmu_id IS NULL THEN 'unregistered'
        WHEN d.station IS NOT NULL THEN 'matched'
        WHEN endpoint_id IN (SELECT endpoint_id FROM announcements) THEN 'missing'
        ELSE 'silent'
    END AS finding,
    pmu_id,
    d.station AS announced_station,
    translate(trim(d.station, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') !=
        translate(trim(s.station, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS name_differs,
    d.nominal_hz != s.nominal_hz AS nominal_differs
FROM devices d
FULL JOIN pmu_sites s USING (endpoint_id, pmu_idcode)
