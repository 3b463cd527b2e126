"""Forecast each PMU's frequency 200 milliseconds ahead to compensate for transmission delay.

The model is linear in the last three ROCOF values and in a correction for unflagged spikes.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from phasorlake.analytics.readings import get_frequency_samples
from phasorlake.functions import clock, wire
from phasorlake.plans.series import value_at_time_offset, with_overlapping_time_blocks
from phasorlake.schemas import READING_KEY

STEP_US = 100 * clock.MILLISECOND
HORIZON_US = 200 * clock.MILLISECOND

# Physical limits on grid frequency changes; larger values indicate a device error.
MAX_ROCOF_HZ_S = 20.0
MAX_CHANGE_HZ = 4.0
# Residuals below the measurement noise floor get equal weight in the fit.
_NOISE_HZ = 0.001

# Extrapolate the two previous values to the current time using ROCOF. The correction is the median
# of those two estimates and the current value, minus the current value.
_STEP_S = STEP_US / clock.SECOND
_CORRECTION_ESTIMATES = (
    f"hz_1 - freq_hz + {_STEP_S} * (rocof_0 + rocof_1) / 2",
    f"hz_2 - freq_hz + {_STEP_S} * (rocof_0 + 2 * rocof_1 + rocof_2) / 2",
)
_CORRECTION = f"greatest(least({', '.join(_CORRECTION_ESTIMATES)}), least(greatest({', '.join(_CORRECTION_ESTIMATES)}), 0))"
FEATURES = ("correction", "rocof_0", "rocof_1", "rocof_2")


def _clamp_change(change_sql: str, max_change_hz: float) -> str:
    return f"greatest(least({change_sql}, {max_change_hz}), -{max_change_hz})"


def forecast_cases(
    readings: DataFrame,
    max_rocof_hz_s: float = MAX_ROCOF_HZ_S,
    max_change_hz: float = MAX_CHANGE_HZ,
) -> DataFrame:
    """Build ``FEATURES`` and ``actual_hz`` for samples with two lags and a value at the horizon.

    A ROCOF whose magnitude exceeds ``max_rocof_hz_s`` is imputed from a neighbouring sample, and
    the correction is clipped to ``max_change_hz``. Neither drops rows or changes ``actual_hz``.
    """
    rocof = expr(f"if(abs(rocof_hz_s) <= {max_rocof_hz_s}, rocof_hz_s, NULL) AS seen_0")
    lag_cols = {
        f"{prefix}_{lag}": value_at_time_offset(column, ["pmu_id"], -lag * STEP_US)
        for prefix, column in (("hz", "freq_hz"), ("seen", "seen_0"))
        for lag in (1, 2)
    }
    imputed = {
        f"rocof_{n}": f"coalesce(seen_{n}, seen_1, seen_0, seen_2, 0)" for n in range(3)
    }
    return (
        with_overlapping_time_blocks(
            get_frequency_samples(readings, rocof),
            "event_time",
            2 * STEP_US,
            HORIZON_US,
        )
        .withColumns(
            {
                **lag_cols,
                "actual_hz": value_at_time_offset("freq_hz", ["pmu_id"], HORIZON_US),
            }
        )
        .filter("NOT in_margin")
        .dropna(subset=["hz_1", "hz_2", "actual_hz"])
        .select("*", *wire.columns(**imputed))
        .withColumn("correction", expr(_clamp_change(_CORRECTION, max_change_hz)))
        .selectExpr(
            *READING_KEY, "time_us", "freq_hz AS current_hz", "actual_hz", *FEATURES
        )
    )


def _predicted_change(coefficients: Mapping[str, float]) -> Column:
    return sum(col(name) * coefficients[name] for name in FEATURES)


def fit_forecast(
    samples: DataFrame, max_change_hz: float = MAX_CHANGE_HZ, num_iterations: int = 3
) -> dict[str, float]:
    """Fit feature coefficients by iteratively reweighted least squares to reduce absolute error.

    Each iteration runs one aggregation that returns the normal equations as a single row. The
    target frequency changes are clipped to ``max_change_hz``.
    """
    change_sql = _clamp_change("actual_hz - current_hz", max_change_hz)
    samples = samples.withColumn("change", expr(change_sql))
    sums = [
        f"coalesce(sum(weight * {a} * {b}), 0)"
        for a in FEATURES
        for b in (*FEATURES, "change")
    ]
    weight = lit(1.0)
    for _ in range(num_iterations):
        equations = np.reshape(
            samples.withColumn("weight", weight).selectExpr(*sums).first(),
            (len(FEATURES), -1),
        )
        solution, *_ = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=None)
        coefficients = dict(zip(FEATURES, solution.tolist()))
        abs_error = F.abs(col("change") - _predicted_change(coefficients))
        weight = 1 / greatest(abs_error, lit(_NOISE_HZ))
    return coefficients


def forecast(samples: DataFrame, coefficients: Mapping[str, float]) -> DataFrame:
    """Return the current, actual and predicted frequency for each sample."""
    predicted = col("current_hz") + _predicted_change(coefficients)
    return samples.select(
        *READING_KEY, "current_hz", "actual_hz", predicted.alias("forecast_hz")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of the persistence baseline."""
    return forecasts.selectExpr(
        "count(*) AS cases",
        "avg(abs(forecast_hz - actual_hz)) AS forecast_error_hz",
        "avg(abs(current_hz - actual_hz)) AS persistence_error_hz",
    )
