SELECT
    pmu_id,
    event_time,
    CASE
        WHEN backfill_id IS NULL THEN 'kept'
        WHEN bool_or(backfill_id IS NULL) OVER same_key THEN 'updated'
        ELSE 'inserted'
    END AS action,
    backfill_id, received_at, stat, freq_hz, rocof_hz_s,
    voltages[1].magnitude AS voltage_a
FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM reading_backfills)
WINDOW same_key AS (PARTITION BY pmu_id, event_time)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY backfill_id IS NULL, received_at DESC, backfill_id DESC
)
