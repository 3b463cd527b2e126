SELECT
    stream_id,
    seq,
    event_time,
    lag(event_time) OVER (PARTITION BY stream_id ORDER BY seq) AS previous_time,
    coalesce(event_time = previous_time, false) AS repeated_time,
    coalesce(event_time < previous_time, false) AS went_back,
    event_time > received_at AS in_future,
    time_quality % 16 = 15 AS clock_failed
FROM records
WHERE event_time IS NOT NULL
QUALIFY repeated_time OR went_back OR in_future OR clock_failed
