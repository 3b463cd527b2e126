-- The pairs that have both angles, with their difference above -180 and up to 180 degrees.
SELECT
    *,
    degrees(near.voltages[1].angle_rad - far.voltages[1].angle_rad) AS plain_deg,
    plain_deg - 360 * ceil((plain_deg - 180) / 360) AS angle_deg
FROM line_pairs
WHERE isfinite(near.voltages[1].angle_rad) AND isfinite(far.voltages[1].angle_rad)
