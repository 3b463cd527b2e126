SELECT
    stream_id, seq, pmu_index, stat,
    stat // 16384 AS data_error,
    stat & 8192 > 0 AS sync_lost,
    stat & 4096 > 0 AS sorted_by_arrival,
    stat & 2048 > 0 AS triggered,
    stat & 1024 > 0 AS config_change_pending,
    stat & 512 > 0 AS data_modified,
    stat // 64 % 8 AS pmu_time_quality,
    stat // 16 % 4 AS unlocked_time,
    stat % 16 AS trigger_reason
FROM pmu_rows
