WITH windowed AS (
    SELECT
        *,
        (time_us % 10000000 + 10000000) % 10000000 AS into_us,
        make_timestamptz(time_us - into_us) AS window_start
    FROM samples
), terms AS (
    SELECT *, unnest(range(1, 21)) / 10 AS f
    FROM (
        SELECT *, freq_hz - avg(freq_hz) OVER (PARTITION BY pmu_id, window_start) AS x FROM windowed
    )
), amplitudes AS (
    SELECT
        pmu_id,
        window_start,
        f,
        count(*) AS n,
        2 / n * sqrt(
            sum(x * cos(2 * pi() * f * into_us / 1e6)) ** 2
            + sum(x * sin(2 * pi() * f * into_us / 1e6)) ** 2
        ) AS amplitude
    FROM terms
    GROUP BY pmu_id, window_start, f
    HAVING n >= 50 AND min(freq_hz) < max(freq_hz)
)
SELECT pmu_id, window_start, n AS samples, min(f) AS peak_hz, max(amplitude) AS amplitude_hz
FROM (
    SELECT * FROM amplitudes
    QUALIFY amplitude >= (1 - 1e-9) * max(amplitude) OVER (PARTITION BY pmu_id, window_start)
)
GROUP BY ALL
