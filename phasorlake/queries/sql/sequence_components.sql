SELECT
    pmu_id,
    event_time,
    parts[1] AS zero_v,
    parts[2] AS positive_v,
    parts[3] AS negative_v,
    negative_v / nullif(positive_v, 0) AS unbalance
FROM (
    SELECT *, [
        sqrt(
            list_sum([v.magnitude * cos(v.angle_rad + turn * (i - 1)) FOR v, i IN phases]) ** 2
            + list_sum([v.magnitude * sin(v.angle_rad + turn * (i - 1)) FOR v, i IN phases]) ** 2
        ) / 3
        FOR turn IN [0, radians(120), radians(240)]
    ] AS parts
    FROM (
        SELECT *, [v FOR v IN voltages[1:3] IF isfinite(v.magnitude) AND isfinite(v.angle_rad)]
            AS phases
        FROM distinct_readings
    )
    WHERE trusted AND len(phases) = 3
)
