"""Spectral analysis to screen each PMU for low-frequency oscillations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, count, expr, pi

from phasorlake.analytics.readings import get_frequency_samples
from phasorlake.functions import clock

_WINDOW_SECONDS = 10
# Window harmonics from 0.1 to 2 Hz, the band of electromechanical oscillations between generators.
_HARMONICS = range(1, 21)
# Amplitudes within this relative tolerance of the maximum are treated as ties.
_TIE_TOLERANCE = 1e-9


def compute_oscillation_spectrum(
    readings: DataFrame, min_samples: int = 50
) -> DataFrame:
    """Find the dominant oscillation in each PMU's frequency per ten-second tumbling window.

    The Fourier sums are plain aggregates over the actual sample times, so gaps and mixed rates
    need no resampling. Windows with too few samples or a constant frequency are dropped.
    """
    window_us = _WINDOW_SECONDS * clock.SECOND
    samples = get_frequency_samples(readings).select(
        "pmu_id",
        "freq_hz",
        clock.period_start("event_time", window_us).alias("window_start"),
        (clock.period_offset_us("event_time", window_us) / window_us * 2 * pi()).alias(
            "turn"
        ),
    )
    samples = samples.selectExpr(
        "*", "freq_hz - avg(freq_hz) OVER (PARTITION BY pmu_id, window_start) AS x"
    )
    amplitudes_sql = ", ".join(
        f"2 * hypot(avg(x * cos({k} * turn)), avg(x * sin({k} * turn)))"
        for k in _HARMONICS
    )
    peak_harmonic_sql = f"array_position(transform(amplitudes, a -> a >= amplitude_hz * (1 - {_TIE_TOLERANCE})), true)"
    return (
        samples.groupBy("pmu_id", "window_start")
        .agg(
            count("*").alias("samples"),
            expr("min(freq_hz) < max(freq_hz) AS varies"),
            expr(f"array({amplitudes_sql}) AS amplitudes"),
        )
        .filter(col("varies") & (col("samples") >= min_samples))
        .withColumn("amplitude_hz", array_max("amplitudes"))
        .selectExpr(
            "pmu_id",
            "window_start",
            "samples",
            f"{peak_harmonic_sql} / {_WINDOW_SECONDS} AS peak_hz",
            "amplitude_hz",
        )
    )
