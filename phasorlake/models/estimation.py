"""Linear state estimation: least-squares bus voltages for the measurements at each timestamp.

The estimate U minimizes the sum of |U - V|^2 over measured voltages plus that of |U(from) - U(to) -
Z I|^2 over metered lines. Timestamps are independent, and each system's size is bounded by the line
registry, so Spark distributes the timestamps and each task solves many systems in a batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_micros

from phasorlake.analytics.readings import get_first_phase_phasors
from phasorlake.functions import phasor
from phasorlake.functions.phasor import Complex
from phasorlake.plans.components import find_component_roots, factorize_pairs
from phasorlake.plans.groups import map_groups

_ESTIMATES_SCHEMA = (
    "time_us bigint, pmu_id bigint, measured boolean, u_re double, u_im double"
)
# Convergence tolerance for the residual, relative to the measurements.
_TOLERANCE = 1e-15
# A well-conditioned system converges in a few dozen iterations, so one that hits this has stalled.
_MAX_STEPS = 10_000


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index, values.real, size) + 1j * np.bincount(
        index, values.imag, size
    )


def _solve_least_squares(
    measured: np.ndarray,
    voltage: np.ndarray,
    from_bus: np.ndarray,
    to_bus: np.ndarray,
    voltage_drop: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations by conjugate gradients, for all connected components at once.

    Every bus is measured or adjacent to a measured bus, so the system is well conditioned. Each
    component uses its own step sizes, so an outlier in one cannot reduce precision in the others.
    """
    size = len(measured)
    component_ids = find_component_roots(from_bus, to_bus, size)

    def sum_net_outflow(flow: np.ndarray) -> np.ndarray:
        return _sum_by(from_bus, flow, size) - _sum_by(to_bus, flow, size)

    def dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.bincount(component_ids, x.real * y.real + x.imag * y.imag, size)[
            component_ids
        ]

    estimate = np.zeros(size, complex)
    residual = direction = voltage + sum_net_outflow(voltage_drop)
    norm_sq = dot(residual, residual)
    threshold = norm_sq * _TOLERANCE**2
    for _ in range(_MAX_STEPS):
        if not (active := norm_sq > threshold).any():
            return estimate
        matvec = measured * direction + sum_net_outflow(
            direction[from_bus] - direction[to_bus]
        )
        step = np.divide(norm_sq, dot(direction, matvec), np.zeros(size), where=active)
        estimate = estimate + step * direction
        residual = residual - step * matvec
        prev_norm_sq = norm_sq
        norm_sq = dot(residual, residual)
        direction = (
            residual
            + np.divide(norm_sq, prev_norm_sq, np.zeros(size), where=active) * direction
        )
    raise ArithmeticError(
        f"the state estimate has not settled after {_MAX_STEPS} steps"
    )


def _estimate(rows: pa.Table, _: np.ndarray) -> dict:
    def to_complex_array(table: pa.Table, prefix: str) -> np.ndarray:
        return table[f"{prefix}_re"].to_numpy() + 1j * table[f"{prefix}_im"].to_numpy()

    has_line = rows["to_pmu"].is_valid()
    lines = rows.filter(has_line)
    times = np.concatenate([rows["time_us"], lines["time_us"]])
    pmu_ids = np.concatenate([rows["pmu_id"], lines["to_pmu"]])
    bus_ids, unique_indices = factorize_pairs(times, pmu_ids)
    measured_bus = bus_ids[: len(rows)]
    to_bus = bus_ids[len(rows) :]

    measured = np.zeros(len(unique_indices), bool)
    voltage = np.zeros(len(unique_indices), complex)
    measured[measured_bus], voltage[measured_bus] = True, to_complex_array(rows, "v")
    solution = _solve_least_squares(
        measured,
        voltage,
        measured_bus[np.asarray(has_line)],
        to_bus,
        to_complex_array(lines, "drop"),
    )
    return {
        "time_us": times[unique_indices],
        "pmu_id": pmu_ids[unique_indices],
        "measured": measured,
        "u_re": solution.real,
        "u_im": solution.imag,
    }


def state_estimation(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the first-phase voltage of every measured bus and of adjacent unmeasured buses."""
    impedance = Complex(col("resistance_ohm"), col("reactance_ohm"))
    valid_lines = lines.filter("metered AND from_pmu != to_pmu").filter(
        phasor.is_finite(impedance.re) & phasor.is_finite(impedance.im)
    )
    connected_pmus = valid_lines.selectExpr(
        "explode(array(from_pmu, to_pmu)) AS pmu_id", "true AS wired"
    ).distinct()
    voltage_drop = (impedance * Complex.named("i")).columns("drop")
    # A PMU with no valid line gets its own group, so unregistered PMUs cannot skew group sizes.
    group_keys = {
        "time_us": "unix_micros(event_time)",
        "wired": "wired IS TRUE",
        "alone": "if(wired, 0, pmu_id)",
    }
    equations = (
        get_first_phase_phasors(readings)
        .join(connected_pmus, "pmu_id", "left")
        .join(valid_lines, expr("pmu_id = from_pmu AND amperes IS NOT NULL"), "left")
        .withColumns(
            {**voltage_drop, **{name: expr(sql) for name, sql in group_keys.items()}}
        )
        .select(*group_keys, "pmu_id", "v_re", "v_im", "to_pmu", *voltage_drop)
    )
    estimate = Complex.named("u")
    return map_groups(equations, list(group_keys), _estimate, _ESTIMATES_SCHEMA).select(
        timestamp_micros("time_us").alias("event_time"),
        "pmu_id",
        "measured",
        estimate.modulus().alias("magnitude_v"),
        estimate.angle().alias("angle_rad"),
    )
