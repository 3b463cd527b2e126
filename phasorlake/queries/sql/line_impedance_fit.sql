SELECT
    line_id,
    pairs,
    r AS resistance_ohm,
    x AS reactance_ohm,
    CASE WHEN isfinite(listed_r) AND isfinite(listed_x) THEN
        sqrt(((r - listed_r) ** 2 + (x - listed_x) ** 2) / nullif(listed_r ** 2 + listed_x ** 2, 0))
    END AS registry_error
FROM (
    SELECT
        line_id,
        resistance_ohm AS listed_r,
        reactance_ohm AS listed_x,
        count(*) AS pairs,
        sum(i.magnitude * (
            v.magnitude * cos(v.angle_rad - i.angle_rad)
                - w.magnitude * cos(w.angle_rad - i.angle_rad)
        )) / sum(i.magnitude ** 2) AS r,
        sum(i.magnitude * (
            v.magnitude * sin(v.angle_rad - i.angle_rad)
                - w.magnitude * sin(w.angle_rad - i.angle_rad)
        )) / sum(i.magnitude ** 2) AS x
    FROM (
        SELECT *, near.voltages[1] AS v, far.voltages[1] AS w, near.currents[1] AS i FROM line_pairs
    )
    WHERE metered AND i.magnitude > 0
        AND 3 = len([p FOR p IN [v, w, i] IF isfinite(p.magnitude) AND isfinite(p.angle_rad)])
    GROUP BY ALL
    HAVING pairs >= 30
)
