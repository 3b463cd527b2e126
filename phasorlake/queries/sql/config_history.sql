SELECT
    endpoint_id,
    row_number() OVER versions::INTEGER AS version,
    stream_id,
    seq,
    lead(place, 1, total + 1) OVER versions - place AS announcements,
    num_pmu,
    data_rate,
    make_timestamptz(soc * 1000000) AS valid_from,
    make_timestamptz(lead(soc) OVER versions * 1000000) AS valid_to
FROM (
    SELECT *, count(*) OVER (PARTITION BY endpoint_id) AS total
    FROM announcements
    QUALIFY b[15:-3] IS DISTINCT FROM lag(b[15:-3]) OVER (PARTITION BY endpoint_id ORDER BY place)
)
WINDOW versions AS (PARTITION BY endpoint_id ORDER BY place)
