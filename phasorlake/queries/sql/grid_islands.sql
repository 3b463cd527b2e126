WITH RECURSIVE medians AS (
    SELECT second_start, pmu_id, list_sort(list(freq_hz))[(count(*) + 1) // 2] AS median_hz
    FROM samples
    GROUP BY ALL
), links AS (
    SELECT a.second_start, a.pmu_id, b.pmu_id AS other
    FROM (
        SELECT unnest([from_pmu, to_pmu]) AS one, unnest([to_pmu, from_pmu]) AS two FROM grid_lines
    )
    JOIN medians a ON a.pmu_id = one
    JOIN medians b ON b.pmu_id = two AND b.second_start = a.second_start
    WHERE abs(a.median_hz - b.median_hz) <= 0.05
), reached AS (
    SELECT second_start, pmu_id AS origin, median_hz, pmu_id FROM medians
    UNION
    SELECT second_start, origin, median_hz, other
    FROM reached
    JOIN links USING (second_start, pmu_id)
)
SELECT
    second_start, origin AS pmu_id, median_hz, min(r.pmu_id) AS island_id, count(*) AS island_size
FROM reached r
GROUP BY second_start, origin, median_hz
