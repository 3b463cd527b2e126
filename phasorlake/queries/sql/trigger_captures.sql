WITH located AS (
    SELECT * FROM distinct_readings LEFT JOIN pmu_sites USING (pmu_id)
), triggers AS (
    SELECT * FROM located
    WHERE stat IS NOT NULL
    QUALIFY stat & 2048 > lag(stat & 2048, 1, 0) OVER (PARTITION BY pmu_id ORDER BY time_us)
)
SELECT
    t.pmu_id,
    t.event_time AS trigger_time,
    count(*) AS reading_count,
    count(DISTINCT r.pmu_id) AS pmu_count,
    min(r.freq_hz) FILTER (r.is_sample) AS min_hz,
    max(r.freq_hz) FILTER (r.is_sample) AS max_hz,
    first(r.event_time ORDER BY r.freq_hz, r.event_time) FILTER (r.is_sample) AS nadir_time
FROM triggers t
JOIN located r ON r.time_us BETWEEN t.time_us - 2000000 AND t.time_us + 5000000
WHERE r.pmu_id = t.pmu_id OR r.grid_area = t.grid_area
GROUP BY t.pmu_id, t.event_time
