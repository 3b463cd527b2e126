SELECT
    pmu_id,
    event_date,
    pmu_id IN (SELECT pmu_id FROM pmu_sites) AS registered,
    count(event_time) AS reading_count,
    count(event_time) FILTER (stat IS NULL) AS no_status,
    count(*) FILTER (stat & 49152 != 0) AS data_errors,
    count(*) FILTER (stat & 57344 = 8192) AS sync_lost,
    count(*) FILTER (trusted AND NOT is_sample) AS no_value,
    count(*) FILTER (is_sample) AS good,
    count(*) FILTER (epoch_us(received_at) - time_us > 1000000) AS late,
    good / nullif(reading_count, 0) AS good_share
FROM distinct_readings
FULL JOIN (
    SELECT pmu_id, unnest((SELECT list(DISTINCT event_date) FROM distinct_readings)) AS event_date
    FROM pmu_sites
) USING (pmu_id, event_date)
GROUP BY pmu_id, event_date
