SELECT
    stream_id,
    seq,
    pmu_index,
    unsigned_values AS raw_values,
    [
        'Good Measurement',
        'PMU error. No information about data',
        'PMU in test mode (do not use values) or',
        'PMU error (do not use values)'
    ][stat // 16384 + 1] AS error_text,
    ['in sync with UTC', 'Not in sync with UTC'][stat // 8192 % 2 + 1] AS sync_text,
    ['Data Sorting by timestamp', 'Data Sorting by arival'][stat // 4096 % 2 + 1] AS sorting_text,
    ['Trigger detected', 'No trigger'][stat // 2048 % 2 + 1] AS trigger_text,
    ['Config change effected', '1 min. to config change'][stat // 1024 % 2 + 1] AS change_text,
    ['Data Modified', 'Data not modified'][stat // 512 % 2 + 1] AS modified_text
FROM pmu_rows
