-- The trusted readings with a finite frequency, with the pause since the one before.
SELECT
    *,
    time_us - lag(time_us) OVER (PARTITION BY pmu_id ORDER BY time_us) AS pause_us,
    freq_hz - nominal_hz AS deviation_hz
FROM distinct_readings
LEFT JOIN pmu_sites USING (pmu_id)
WHERE is_sample
