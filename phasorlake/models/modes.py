"""Estimate the frequency, damping and shape of the modes in each recorded ringdown.

Spark finds the recordings, separates ringdowns from sustained disturbances and false triggers, and
groups each ringdown's samples for a single fit. All PMUs share the onset and the modes' poles.
Given those, the model is linear in each PMU's baseline, drift and amplitudes, so only the poles
need a nonlinear search (variable projection; Golub and Pereyra, 1973). Samples keep their original
timestamps, so gaps and mixed sample rates need no interpolation.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
)

from phasorlake.analytics.recordings import (
    ARRIVAL_HZ,
    RECORDING_KEY,
    get_recording_samples,
    compute_wave_arrival_times,
)
from phasorlake.functions import clock
from phasorlake.plans.groups import group_slices, map_sorted_groups

# Operators commonly act on modes with less damping than this.
POOR_DAMPING = 0.05
BAND_HZ, MAX_MODES = (0.1, 2.0), 3
# A ringdown needs at least SWING_SAMPLES samples with a deviation between SWING_HZ and ARRIVAL_HZ.
SWING_HZ, SWING_SAMPLES = 0.008, 3

# Sample rate of the time grid and candidate decay rates (1/s) used to search for new modes.
_GRID_HZ = 50
_DECAYS = (-0.1, 0.0, 0.05, 0.15, 0.4, 1.0)
# A sample is a spike if its residual exceeds this many standard deviations of the noise.
_SPIKE_DEVIATIONS = 8
_MIN_NOISE_HZ = 1e-5
_STEPS = 30

_COLUMNS = {
    "grid_area": "string",
    "recording_start": "timestamp",
    "mode_index": "int",
    "pmu_id": "bigint",
    **dict.fromkeys(["onset_s", "mode_hz", "damping_ratio"], "double"),
    **dict.fromkeys(["amplitude_hz", "phase_rad", "base_hz", "drift_hz_s"], "double"),
}


class _Fit(NamedTuple):
    """A ringdown model over one padded row of samples per PMU; ``used`` marks the samples to fit.

    Each mode is the real part of an amplitude times ``exp(pole * t)``, starting at the ``onset``.
    """

    times: np.ndarray
    hz: np.ndarray
    used: np.ndarray
    onset: float
    poles: np.ndarray

    def waves(self, lead_s: float = 0.0) -> np.ndarray:
        """Return each mode's waveform, scaled to a peak of 1 and extended ``lead_s`` before the onset."""
        elapsed = (self.times - self.onset)[..., None]
        exponents = self.poles * np.maximum(elapsed, -lead_s) - self.growth()
        return np.exp(exponents) * (elapsed >= -lead_s)

    def growth(self) -> np.ndarray:
        return np.maximum(self.poles.real, 0) * (self.times.max() - self.onset)

    def regress(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Regress each PMU's values on baseline, drift and modes; return coefficients and residuals."""
        elapsed = (self.times - self.onset)[..., None]
        waves = self.waves()
        design = np.concatenate(
            [np.ones_like(elapsed), elapsed, waves.real, -waves.imag], axis=2
        )
        weighted = design.transpose(0, 2, 1) * self.used[:, None, :]
        coeffs = np.linalg.pinv(weighted @ design, 1e-13, hermitian=True) @ (
            weighted @ values
        )
        return coeffs, values - design @ coeffs

    def solve(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each PMU's baseline and drift, its complex amplitudes, and all residuals."""
        coeffs, residuals = (part[..., 0] for part in self.regress(self.hz[..., None]))
        real, imaginary = np.split(coeffs[:, 2:], 2, axis=1)
        return coeffs[:, :2], real + 1j * imaginary, residuals

    def misfit(self) -> float:
        return float(np.sum(self.solve()[2][self.used] ** 2))

    def with_poles(self, poles: np.ndarray) -> "_Fit":
        angular_freqs = np.clip(poles.imag, *np.multiply(BAND_HZ, math.tau))
        growth_rates = np.clip(
            poles.real,
            -angular_freqs,
            np.minimum(angular_freqs, 20 / (np.ptp(self.times) + 1)),
        )
        return self._replace(poles=growth_rates + 1j * angular_freqs)


def _add_mode(fit: _Fit) -> _Fit:
    """Add the damped sinusoid that explains the most residual energy across all PMUs."""
    elapsed = fit.times - fit.onset
    after_onset = fit.used & (elapsed >= 0)
    pmus = np.nonzero(after_onset)[0]
    elapsed = elapsed[after_onset]
    residuals = fit.solve()[2][after_onset]
    steps = np.rint(elapsed * _GRID_HZ).astype(int)
    fft_size = 4 << int(steps.max(initial=_GRID_HZ)).bit_length()
    hz = np.fft.rfftfreq(fft_size, 1 / _GRID_HZ)
    candidates = []
    in_band = (BAND_HZ[0] <= hz) & (hz <= BAND_HZ[1])
    for decay in _DECAYS:
        envelope = np.exp(-decay * elapsed)
        grid = np.zeros((len(fit.hz), fft_size))
        norms = np.sqrt(np.bincount(pmus, envelope**2, len(grid))) + 1e-9
        np.add.at(grid, (pmus, steps), residuals * envelope / norms[pmus])
        energy = np.sum(abs(np.fft.rfft(grid)[:, in_band]) ** 2, axis=0)
        candidates.append(
            (energy.max(), -decay, math.tau * hz[in_band][energy.argmax()])
        )
    return fit.with_poles(np.append(fit.poles, complex(*max(candidates)[1:])))


def _refine_poles(fit: _Fit) -> _Fit:
    """Refine the poles with Levenberg-Marquardt, projecting out the linear parameters."""
    misfit, lm_damping = fit.misfit(), 1e-3
    for _ in range(_STEPS):
        _, amplitudes, residuals = fit.solve()
        jacobian = (
            amplitudes[:, None] * fit.waves() * (fit.times - fit.onset)[..., None]
        )
        jacobian = fit.regress(np.concatenate([jacobian.real, -jacobian.imag], axis=2))[
            1
        ][fit.used]
        normal_matrix = (
            jacobian.T @ jacobian * (1 + lm_damping * np.eye(jacobian.shape[1]))
        )
        real, imaginary = np.split(
            np.linalg.pinv(normal_matrix) @ jacobian.T @ residuals[fit.used], 2
        )
        trial = fit.with_poles(fit.poles + real + 1j * imaginary)
        improvement = misfit - trial.misfit()
        if improvement > 0:
            fit, misfit = trial, misfit - improvement
        if abs(improvement) <= 1e-5 * misfit:
            break
        lm_damping *= 0.2 if improvement > 0 else 10
    return fit


def _refine_onset(fit: _Fit, is_sample: np.ndarray) -> _Fit:
    """Move the onset to the time that minimizes the clipped squared error, and mask out spikes."""
    _, amplitudes, residuals = fit.solve()
    trend_errors = residuals + np.sum(amplitudes[:, None] * fit.waves(), axis=2).real
    model_errors = (
        trend_errors - np.sum(amplitudes[:, None] * fit.waves(lead_s=10), axis=2).real
    )
    threshold = _SPIKE_DEVIATIONS * max(
        math.sqrt(np.mean(residuals[fit.used] ** 2)), _MIN_NOISE_HZ
    )
    loss_delta = (
        np.minimum(abs(model_errors), threshold) ** 2
        - np.minimum(abs(trend_errors), threshold) ** 2
    )
    unique_times, time_indices = np.unique(fit.times[is_sample], return_inverse=True)
    onset = unique_times[
        np.cumsum(np.bincount(time_indices, loss_delta[is_sample])[::-1])[::-1].argmin()
    ]
    used = is_sample & (np.minimum(abs(model_errors), abs(trend_errors)) <= threshold)
    return fit._replace(
        onset=onset, used=used | is_sample & ~used.any(axis=1, keepdims=True)
    )


def _is_significant_improvement(extended: _Fit, reduced: _Fit) -> bool:
    """Return whether an extra mode reduces the misfit far more than fitting pure noise would."""
    num_pmus = len(extended.hz)
    misfit = extended.misfit()
    noise_variance = max(misfit / extended.used.sum(), _MIN_NOISE_HZ**2)
    return reduced.misfit() - misfit > noise_variance * (
        2 * num_pmus + 14 * math.sqrt(num_pmus) + 30
    )


def _fit_ringdown(fit: _Fit, is_sample: np.ndarray) -> _Fit:
    """Add modes while the fit improves significantly, then prune any that have become redundant."""

    def refine(estimate: _Fit) -> _Fit:
        for _ in range(2):
            estimate = _refine_onset(_refine_poles(estimate), is_sample)
        return estimate

    fit = refine(_add_mode(fit))
    while len(fit.poles) < MAX_MODES and _is_significant_improvement(
        extended := _add_mode(fit), fit
    ):
        fit = refine(extended)
    while len(fit.poles) > 1:
        candidates = (
            fit.with_poles(np.delete(fit.poles, mode)) for mode in range(len(fit.poles))
        )
        if _is_significant_improvement(
            fit, reduced := _refine_poles(min(candidates, key=_Fit.misfit))
        ):
            break
        fit = refine(reduced)
    return _refine_poles(fit)


def _extract_modes(samples: pa.Table) -> Iterator[tuple]:
    """Fit one recording and yield the columns from ``mode_index`` onward for each mode and PMU.

    ``samples`` must be sorted by PMU and time.
    """
    pmus, counts = np.unique(samples["pmu_id"], return_counts=True)
    is_sample = np.arange(counts.max()) < counts[:, None]
    times, hz, is_smooth = padded = np.zeros((3, *is_sample.shape))
    padded[:, is_sample] = [
        samples[name].to_numpy() for name in ("s", "freq_hz", "is_smooth")
    ]
    medians = np.array([np.median(row[:count]) for row, count in zip(hz, counts)])
    hz = np.clip(hz - medians[:, None], -1e3, 1e3)
    # Exclude the samples just before the first swing until the onset has been estimated.
    swing_s = samples["swing_s"][0].as_py()
    times[~is_sample] = swing_s
    used = (is_smooth > 0) & ((times >= swing_s) | (times < swing_s - 2))
    used |= is_sample & ~used.any(axis=1, keepdims=True)
    fit = _fit_ringdown(_Fit(times, hz, used, swing_s, np.zeros(0, complex)), is_sample)
    trends, amplitudes, _ = fit.solve()
    for index, mode in enumerate(np.argsort(fit.poles.imag), 1):
        pole = fit.poles[mode]
        shape = amplitudes[:, mode] * np.exp(-fit.growth()[mode])
        mode_params = (
            fit.onset,
            np.clip(pole.imag / math.tau, *BAND_HZ),
            -pole.real / abs(pole),
        )
        for pmu, amplitude, median, (base, drift) in zip(pmus, shape, medians, trends):
            yield index, pmu, *mode_params, abs(amplitude), np.angle(
                amplitude
            ), median + base, drift


def _fit_recordings(samples: pa.Table, recordings: np.ndarray) -> dict:
    results = []
    for rows in group_slices(recordings):
        recording_key = [samples[name][rows.start].as_py() for name in RECORDING_KEY]
        results += [(*recording_key, *row) for row in _extract_modes(samples[rows])]
    return dict(zip(_COLUMNS, zip(*results)))


def _ringdown_samples(samples: DataFrame, fit_s: float) -> DataFrame:
    """Select each ringdown's samples within ``fit_s`` of its first swing (``swing_s``)."""
    arrival_counts = compute_wave_arrival_times(samples).groupBy(RECORDING_KEY).count()
    hour = clock.trunc_div(
        clock.elapsed_us("recording_start", "event_time"), clock.HOUR
    )
    window = Window.partitionBy(*RECORDING_KEY, "pmu_id", hour).orderBy("event_time")
    prev_diff, next_diff = (
        col("freq_hz") - shift("freq_hz").over(window) for shift in (lag, lead)
    )
    spike_hz = greatest(
        least(prev_diff, next_diff), -greatest(prev_diff, next_diff), lit(0)
    )
    samples = samples.withColumns(
        {
            "s": clock.elapsed_us("recording_start", "event_time") / clock.SECOND,
            "swings": col("departure_hz").between(SWING_HZ, ARRIVAL_HZ),
            "lasts": lead("departure_hz").over(window) >= SWING_HZ / 2,
            "is_smooth": spike_hz <= ARRIVAL_HZ,
            "opens": prev_diff.isNull(),
        }
    )
    recording_stats = samples.groupBy(RECORDING_KEY).agg(
        count_distinct("pmu_id").alias("pmus"),
        count_if("swings").alias("swinging"),
        expr(
            "coalesce(min(if(swings AND lasts, s, NULL)), min(if(swings, s, NULL))) AS swing_s"
        ),
    )
    ringdowns = recording_stats.join(arrival_counts, RECORDING_KEY, "left").filter(
        f"2 * zeroifnull(count) < pmus AND swinging >= {SWING_SAMPLES}"
    )
    # Always keep one sample per hour, so a PMU with no data near the swing still gets a baseline.
    in_fit_range = f"abs(s - swing_s) <= {fit_s}"
    fit_samples = samples.join(ringdowns, RECORDING_KEY).filter(
        f"{in_fit_range} OR opens"
    )
    return fit_samples.selectExpr(
        *(*RECORDING_KEY, "pmu_id", "freq_hz", "swing_s"),
        f"if({in_fit_range}, s, swing_s - {fit_s}) AS s",
        f"is_smooth AND {in_fit_range} AS is_smooth",
    )


def oscillation_modes(
    readings: DataFrame, sites: DataFrame, fit_s: float = 300.0
) -> DataFrame:
    """Return one row per ringdown, mode and PMU, flagging modes that are ``poorly_damped``.

    ``readings`` may come from disturbance recorders or from the archive. A ringdown is an
    oscillating recording in which a sustained disturbance reaches fewer than half of the PMUs. With
    t in seconds since the ``onset``, a PMU's frequency is ``base_hz + drift_hz_s * t``. From the
    onset, each of one to three modes adds
    ``amplitude_hz * exp(-s * t) * cos(2 * pi * mode_hz * t + phase_rad)``. A growing mode has a
    negative ``damping_ratio``.

    Each ringdown is treated as a single event and fitted within ``fit_s`` of its first swing. For
    recordings that span hours, use ``swings.swing_modes`` to detect and fit each swing.
    """
    # Fitting is expensive relative to the data size, so fix the partition count to avoid coalescing.
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples = _ringdown_samples(get_recording_samples(readings, sites), fit_s)
    samples = samples.repartition(num_partitions, *RECORDING_KEY).sortWithinPartitions(
        *RECORDING_KEY, "pmu_id", "s"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
    columns = list(_COLUMNS)
    return map_sorted_groups(samples, RECORDING_KEY, _fit_recordings, schema).select(
        *columns[:4],
        clock.add_microseconds(
            "recording_start", expr("bigint(rint(onset_s * 1e6))")
        ).alias("onset"),
        *columns[5:7],
        (col("damping_ratio") < POOR_DAMPING).alias("poorly_damped"),
        *columns[7:],
    )
