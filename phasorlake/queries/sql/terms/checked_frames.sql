-- Every row of frames with its bytes as the list b, its header fields, and as destination its type
-- or the first check that it fails.
SELECT
    *,
    (b[3] * 256 + b[4])::INTEGER AS frame_size,
    (b[5] * 256 + b[6])::INTEGER AS idcode,
    ((b[7] * 256 + b[8]) * 256 + b[9]) * 256 + b[10] AS soc,
    b[11]::INTEGER AS time_quality,
    ((b[12] * 256 + b[13]) * 256 + b[14])::INTEGER AS fraction,
    CASE
        WHEN b[1] IS DISTINCT FROM 170 THEN 'bad_sync'
        WHEN len(b) < 16 OR len(b) != frame_size THEN 'bad_length'
        -- Long division of the bytes, the first two inverted, by x^16 + x^12 + x^5 + 1.
        WHEN 0 != list_reduce(
            list_transform(b, lambda byte, i: if(i <= 2, 255 - byte, byte)),
            lambda rest, byte: xor(
                xor(rest * 256 + byte, xor(rest >> 8, rest >> 12)),
                xor(xor(rest >> 8, rest >> 12) << 5, xor(rest >> 8, rest >> 12) << 12)
            ) & 65535
        ) THEN 'bad_crc'
        ELSE coalesce(
            ['Data', 'Header', 'Config-1', 'Config-2', 'Command', 'Config-3'][b[2] // 16 % 8 + 1],
            'Error'
        )
    END AS destination,
    destination NOT LIKE 'bad%' AS intact
FROM (
    SELECT *, [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(frame), '..')] AS b
    FROM frames
)
