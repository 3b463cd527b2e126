SELECT
    line_id,
    second_start,
    count(*) AS pairs,
    count(*) FILTER (abs(angle_deg) > 30) AS pairs_over,
    max(abs(angle_deg)) AS max_angle_deg
FROM line_angles
GROUP BY ALL
HAVING pairs_over > 0
