-- Every line with the simultaneous trusted readings at its two ends.
SELECT l.*, near.event_time, near.second_start, near, far
FROM grid_lines l
JOIN distinct_readings near ON near.pmu_id = from_pmu
JOIN distinct_readings far ON far.pmu_id = to_pmu AND far.event_time = near.event_time
WHERE near.trusted AND far.trusted
