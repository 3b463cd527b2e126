"""Estimate the modes of every decaying or growing swing in a continuous archive of readings.

Spark resamples an area's PMUs to a common time grid and finds the periods in which any of them is
active. Only these periods are fitted. Long ones are split into overlapping blocks, with the boundary
between blocks placed at the point of lowest activity. The matrix pencil method (Hua and Sarkar,
1990) fits all PMUs with the same damped sinusoids. A window that a few sinusoids cannot explain
contains several events, and is split by time or by PMU until the parts can be fitted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from phasorlake.analytics.frequency import resample
from phasorlake.analytics.readings import (
    GlitchFilterConfig,
    get_pmu_areas,
    get_frequency_samples,
    remove_glitches,
)
from phasorlake.functions import clock
from phasorlake.models.modes import POOR_DAMPING
from phasorlake.plans.groups import group_slices, map_groups
from phasorlake.plans.series import (
    TIME_BLOCK_US,
    Series,
    sessionize,
    with_overlapping_time_blocks,
)
from phasorlake.sources.scratch import materialize

_RATE_HZ = 10
_STEP_US = clock.SECOND // _RATE_HZ
# A grid point counts as missing if the samples around it are further apart than this.
_MAX_BRIDGED_GAP_US = 120 * clock.MILLISECOND
# Minimum window length in steps, and maximum window length in cycles of the slowest mode.
_SHORTEST, _LONGEST_CYCLES = 20, 10
# Block length in maximum-length windows, excluding the margins.
_WINDOWS_PER_BLOCK = 6
_QUIET_STEPS, _LAGS = 8, 60
# Model orders to try: a pole pair for each of one to three modes, and up to two poles for the trend.
_ORDERS = (3, 4, 5, 6, 7, 8)
# Minimum fraction of a PMU's variance that a fit must explain, and minimum cycles per mode.
_MIN_FIT, _MIN_CYCLES = 0.9, 1.25
# Maximum fraction of unexplained variance in any minimum-length subwindow.
_MAX_LOCAL_MISFIT = 0.2
# A mode with few cycles and a small share of every PMU's variance is a fitting artifact.
_MIN_SHARE, _SURE_CYCLES = 0.1, 8
_MAX_DAMPING = 0.3
# Poles less than this many cycles per window apart are merged into one mode with a varying envelope.
_RESOLUTION = 1.5

_COLUMNS = {
    "grid_area": "string",
    "start": "bigint",
    "span_s": "double",
    "mode_hz": "double",
    "damping_ratio": "double",
    "amplitude_hz": "double",
    "fit": "double",
    "shape": "array<struct<pmu_id: bigint, magnitude: double, phase_deg: double>>",
}


class _Fit(NamedTuple):
    """Shared poles and their waveforms, with each PMU's amplitudes, signal and residuals."""

    poles: np.ndarray
    waves: np.ndarray
    amplitudes: np.ndarray
    signals: np.ndarray
    residuals: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        return 1 - np.sum(self.residuals**2, axis=1) / np.sum(self.signals**2, axis=1)

    def holds(self, least_hz: float) -> np.ndarray:
        """Flag the PMUs that fit both overall and locally, so a large event cannot hide a small one."""
        signal_var, residual_var = (
            sliding_window_view(values, _SHORTEST, axis=1).var(axis=2)
            for values in (self.signals, self.residuals)
        )
        is_poor_fit = (residual_var > _MAX_LOCAL_MISFIT * signal_var) & (
            residual_var > (least_hz / 2) ** 2
        )
        return (self.explained >= _MIN_FIT) & ~is_poor_fit.any(axis=1)


def _peak_to_peak(hz: np.ndarray) -> np.ndarray:
    return np.nan_to_num(np.fmax.reduce(hz, axis=-1) - np.fmin.reduce(hz, axis=-1))


def _max_window_steps(band_hz: tuple[float, float]) -> int:
    return int(_LONGEST_CYCLES / band_hz[0] * _RATE_HZ)


def _fit_poles(signals: np.ndarray, poles: np.ndarray) -> _Fit:
    # Scale each waveform to a peak of 1 so that growing modes cannot overflow.
    steps = np.arange(signals.shape[1]) - (abs(poles)[:, None] > 1) * (
        signals.shape[1] - 1
    )
    waves = poles[:, None] ** steps
    is_observed = np.isfinite(signals)
    values = np.nan_to_num(signals)
    normal_matrix = (waves.conj() * is_observed[:, None, :]) @ waves.T
    amplitudes = (
        np.linalg.pinv(normal_matrix) @ (values @ waves.conj().T)[:, :, None]
    )[:, :, 0]
    return _Fit(
        poles,
        waves,
        amplitudes,
        values,
        values - (amplitudes @ waves).real * is_observed,
    )


def _best_fit(hz: np.ndarray) -> _Fit | None:
    """Fit rows that may have gaps, accepting a higher model order only if it halves the misfit."""
    signals = hz - np.nanmean(hz, axis=1, keepdims=True)
    # Poles can only be estimated from complete windows, so shorten them if there are many gaps.
    lags = min(signals.shape[1] // 2, _LAGS)
    while True:
        windows = sliding_window_view(signals, lags, axis=1).reshape(-1, lags)
        complete_windows = windows[np.isfinite(windows).all(axis=1)]
        if 3 * len(complete_windows) >= len(windows):
            break
        if (lags := 2 * lags // 3) <= _ORDERS[0]:
            return None
    energy, basis = np.linalg.eigh(complete_windows.T @ complete_windows)
    max_order = min(np.count_nonzero(energy >= 1e-6 * energy[-1]), lags - 1)
    best = None
    for order in sorted({min(order, max_order) for order in _ORDERS}):
        shift = np.linalg.pinv(basis[:-1, -order:]) @ basis[1:, -order:]
        fit = _fit_poles(signals, np.linalg.eigvals(shift).astype(complex))
        if not best or np.median(1 - fit.explained) < np.median(1 - best.explained) / 2:
            best = fit
    return best


def _extract_modes(fit: _Fit) -> Iterator[tuple[int, int, complex, np.ndarray]]:
    """Yield each mode's first and last step, complex exponent (1/s) and peak amplitudes.

    A mode that grows and then decays is yielded once for each part.
    """
    num_steps = fit.waves.shape[1]
    cycles = np.angle(fit.poles) / math.tau * num_steps
    sorted_indices = np.argsort(cycles)[np.sort(cycles) >= 0.5]
    for pole_indices in np.split(
        sorted_indices,
        np.flatnonzero(np.diff(cycles[sorted_indices]) >= _RESOLUTION) + 1,
    ):
        mode_signal = fit.amplitudes[:, pole_indices] @ fit.waves[pole_indices]
        mode_cycles = (
            np.angle(np.vdot(mode_signal[:, :-1], mode_signal[:, 1:]))
            / math.tau
            * num_steps
        )
        variance_shares = np.sum((2 * mode_signal.real) ** 2, axis=1) / np.sum(
            fit.signals**2, axis=1
        )
        if (
            mode_cycles < _MIN_CYCLES
            or variance_shares.max() < _MIN_SHARE
            and mode_cycles < _SURE_CYCLES
        ):
            continue
        peak = int(np.argmax(np.sum(abs(mode_signal) ** 2, axis=0)))
        is_burst = len(pole_indices) > 1 and num_steps / 4 <= peak <= num_steps * 3 / 4
        for first, last in (
            [(0, peak), (peak, num_steps - 1)] if is_burst else [(0, num_steps - 1)]
        ):
            current = mode_signal[:, first:last]
            shifted = mode_signal[:, first + 1 : last + 1]
            pole = np.vdot(current, shifted) / np.vdot(current, current)
            yield first, last, np.log(pole) * _RATE_HZ, 2 * mode_signal[:, peak]


@dataclass(frozen=True)
class _ModeSearch:
    """Mode search over one block of one area. ``hz`` has a row for each of ``pmus``, NaN in gaps.

    ``hz`` includes a margin of one maximum-length window on each side.
    """

    pmus: np.ndarray
    hz: np.ndarray
    least_hz: float
    band_hz: tuple[float, float]

    def _lead_in(self, hz: np.ndarray) -> int:
        """Count the leading steps before any PMU becomes active."""
        running_range = np.fmax.accumulate(hz, axis=1) - np.fmin.accumulate(hz, axis=1)
        threshold = max(self.least_hz, _peak_to_peak(hz).max() / 20)
        return int(np.count_nonzero(~(running_range >= threshold).any(axis=0)))

    def _division(self, hz: np.ndarray) -> tuple[int, bool]:
        """Return a window's split point and whether the window has a quiet period.

        The split is at the least active step of the longest quiet period, or of the middle half of
        the window if there is none.
        """
        activity = _peak_to_peak(sliding_window_view(hz, _QUIET_STEPS, axis=1)).max(
            axis=0
        )
        is_quiet = activity < self.least_hz
        starts, ends = (
            np.flatnonzero(np.diff(is_quiet, prepend=0, append=0)).reshape(-1, 2).T
        )
        if len(starts):
            first = starts[np.argmax(ends - starts)]
            last = ends[np.argmax(ends - starts)]
        else:
            first = len(activity) // 4
            last = len(activity) * 3 // 4
        return int(first + np.argmin(activity[first:last]) + _QUIET_STEPS // 2), bool(
            len(starts)
        )

    def _handover(self, edge: int) -> int:
        """Return the split point near a block edge; the adjacent block computes the same point."""
        margin = _max_window_steps(self.band_hz)
        return (
            edge - margin + self._division(self.hz[:, edge - margin : edge + margin])[0]
        )

    def _rows(self, start: int, pmu_indices: np.ndarray, fit: _Fit) -> Iterator[tuple]:
        for first, last, exponent, shape in _extract_modes(fit):
            mode_hz = exponent.imag / math.tau
            damping = -exponent.real / abs(exponent)
            peak_amplitude = shape[np.argmax(abs(shape))]
            is_mode = (
                self.band_hz[0] <= mode_hz <= self.band_hz[1]
                and abs(damping) < _MAX_DAMPING
            )
            if is_mode and abs(peak_amplitude) >= self.least_hz:
                relative_shape = shape / peak_amplitude
                pmus = self.pmus[pmu_indices].tolist()
                shape_entries = list(
                    zip(pmus, abs(relative_shape), np.angle(relative_shape, deg=True))
                )
                start_and_span = start + first, (last - first) / _RATE_HZ
                yield *start_and_span, mode_hz, damping, abs(
                    peak_amplitude
                ), fit.explained.mean(), shape_entries

    def modes(self) -> Iterator[tuple]:
        """Yield each mode's columns from ``start`` onward; ``start`` is a step offset in the block."""
        max_steps = _max_window_steps(self.band_hz)
        edges = max_steps, self.hz.shape[1] - max_steps
        stack = [(np.arange(len(self.pmus)), *map(self._handover, edges))]
        while stack:
            # Subwindows inherit untrimmed bounds, since repeated trimming would truncate small swings.
            rows, low, high = stack.pop()
            hz = self.hz[rows, low:high]
            start = low + self._lead_in(hz)
            end = high - self._lead_in(hz[:, ::-1])
            if end - start < _SHORTEST:
                continue
            rows = rows[_peak_to_peak(self.hz[rows, start:end]) >= self.least_hz]
            if not len(rows):
                continue
            hz = self.hz[rows, start:end]
            is_inlier = (2 * np.isfinite(hz).sum(axis=1) >= end - start) & (
                end - start <= max_steps
            )
            fit = _best_fit(hz[is_inlier]) if is_inlier.any() else None
            is_inlier[is_inlier] = fit.holds(self.least_hz) if fit else False
            if is_inlier.all():
                yield from self._rows(start, rows, fit)
                continue
            split_step, has_quiet_period = self._division(hz)
            if (
                has_quiet_period
                and 2 * is_inlier.sum() < len(rows)
                or not fit
                or len(rows) == 1
            ):
                stack += [
                    (rows, start + split_step, high),
                    (rows, low, start + split_step),
                ]
            else:
                is_inlier[np.argmax(_peak_to_peak(hz))] |= not is_inlier.any()
                stack += [(rows[mask], low, high) for mask in (is_inlier, ~is_inlier)]


def _filter_active_periods(
    points: DataFrame, least_hz: float, max_steps: int
) -> DataFrame:
    """Keep the points in periods when any PMU in their area is active, adding the period's ``onset``.

    A PMU is active when its peak-to-peak range reaches ``least_hz`` within one cycle of the slowest
    mode. A period continues across any gap that a fit could bridge: up to half the maximum window.
    """
    half_cycle_us = max_steps * _STEP_US // (2 * _LONGEST_CYCLES)
    max_gap_us = (max_steps // 2 + 1) * _STEP_US
    block_window = Window.partitionBy("pmu_id", "time_block").orderBy("time_us")
    cycle_window = block_window.rangeBetween(-half_cycle_us, half_cycle_us)
    active_times = (
        with_overlapping_time_blocks(points, "grid_time", half_cycle_us, half_cycle_us)
        .withColumn(
            "range_hz",
            F.max("freq_hz").over(cycle_window) - F.min("freq_hz").over(cycle_window),
        )
        .filter(~col("in_margin") & (col("range_hz") >= least_hz))
        .selectExpr("grid_area", "grid_time", "true AS moves")
        .distinct()
    )
    first_block, last_block = (
        clock.period_number(time, TIME_BLOCK_US) for time in ("grid_time", "until")
    )
    area_series = Series.in_time("grid_area", order="grid_time")
    active_periods = sessionize(
        active_times, area_series, "moves", {}, max_gap_us
    ).select(
        "grid_area",
        clock.period_number("grid_time", _STEP_US).alias("onset"),
        clock.period_number("until", _STEP_US).alias("last_step"),
        explode(sequence(first_block, last_block)).alias("time_block"),
    )
    candidates = points.withColumn("time_block", first_block).join(
        active_periods, ["grid_area", "time_block"]
    )
    return candidates.filter("step BETWEEN onset AND last_step").select(
        *points.columns, "onset"
    )


def _assign_overlapping_blocks(points: DataFrame, max_steps: int) -> DataFrame:
    """Replicate each point into every block containing it, with the block's first step as ``origin``.

    A period's first block has its overlap just before the ``onset``, so most periods need one block.
    """
    block_size = lit(_WINDOWS_PER_BLOCK * max_steps)
    step = col("step")
    bounds = step - 2 * max_steps, step
    first, last = (
        bound - pmod(bound - col("onset") + 2 * max_steps, block_size)
        for bound in bounds
    )
    origins = sequence(first, last, block_size)
    return points.select(
        "grid_area", "pmu_id", "freq_hz", step, explode(origins).alias("origin")
    )


def _search_blocks(points: pa.Table, blocks: np.ndarray, **limits) -> dict:
    pmu_ids, steps, values = (
        points[name].to_numpy() for name in ("pmu_id", "step", "freq_hz")
    )
    results = []
    for rows in group_slices(blocks):
        area, origin = (
            points[name][rows.start].as_py() for name in ("grid_area", "origin")
        )
        pmus, pmu_indices = np.unique(pmu_ids[rows], return_inverse=True)
        hz = np.full(
            (
                len(pmus),
                (_WINDOWS_PER_BLOCK + 2) * _max_window_steps(limits["band_hz"]),
            ),
            np.nan,
        )
        hz[pmu_indices, steps[rows] - origin] = values[rows]
        modes = _ModeSearch(pmus, hz, **limits).modes()
        results += [(area, origin + start, *rest) for start, *rest in modes]
    return {
        name: [mode[index] for mode in results] for index, name in enumerate(_COLUMNS)
    }


def swing_modes(
    readings: DataFrame,
    sites: DataFrame,
    min_amplitude_hz: float = 0.01,
    band_hz: tuple[float, float] = (0.1, 2.5),
    glitch_config: GlitchFilterConfig = GlitchFilterConfig(),
) -> DataFrame:
    """Return one row per area, swing and in-band mode, flagging modes that are ``poorly_damped``.

    A growing mode has a negative ``damping_ratio``. ``amplitude_hz`` is the peak amplitude of any
    PMU within ``span_s`` of ``start_time``. ``shape`` gives every PMU's magnitude and phase relative
    to that PMU; phases near 180 degrees mark PMUs that swing against it. A PMU is included if it has
    at least half of a swing's samples. A swing longer than ten cycles of the band's lowest frequency
    is split, with a row for each part.
    """
    samples = remove_glitches(get_frequency_samples(readings), glitch_config)
    points = materialize(
        resample(samples, _STEP_US, _MAX_BRIDGED_GAP_US)
        .join(get_pmu_areas(sites), "pmu_id")
        .withColumn("step", clock.period_number("grid_time", _STEP_US))
        .drop("interpolated")
    )
    max_steps = _max_window_steps(band_hz)
    blocks = _assign_overlapping_blocks(
        _filter_active_periods(points, min_amplitude_hz, max_steps), max_steps
    )
    search = partial(_search_blocks, least_hz=min_amplitude_hz, band_hz=band_hz)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
    return map_groups(blocks, ["grid_area", "origin"], search, schema).selectExpr(
        "grid_area",
        f"timestamp_micros(start * {_STEP_US}) AS start_time",
        *list(_COLUMNS)[2:],
        f"damping_ratio < {POOR_DAMPING} AS poorly_damped",
    )
