"""Incident recording tests: arrival times against a reference, and models on synthetic signals."""

import cmath
import itertools
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from phasorlake.analytics.recordings import (
    get_recording_samples,
    compute_wave_arrival_times,
)
from phasorlake.functions.clock import SECOND
from phasorlake.models.location import disturbance_location
from phasorlake.models.modes import oscillation_modes
from phasorlake.sources.tables import load, load_tables
from tests.odd_rows import MIDNIGHT
from tests.support import assert_same_rows, make_dataframe, all_finite, collect_rows


def sample(pmu_id, seconds, freq_hz):
    return pmu_id, MIDNIGHT + round(seconds * SECOND), 0, freq_hz


def make_sites(spark, count):
    return make_dataframe(
        spark, "pmu_sites", [(n, "e", n, None, "area", 50, 1e3) for n in range(count)]
    )


@pytest.fixture(scope="module")
def recordings(spark, data_dir):
    """Return elapsed seconds, frequencies and deviations from baseline per recording and PMU."""
    areas = dict(
        collect_rows(load(spark, data_dir, "pmu_sites").select("pmu_id", "grid_area"))
    )
    samples = {
        (areas[pmu_id], time, pmu_id, hz)
        for pmu_id, time, stat, hz in collect_rows(
            load(spark, data_dir, "recorder_readings")
        )
        if areas.get(pmu_id) is not None and stat is not None and not stat & 0xE000
        if all_finite(hz)
    }
    traces_by_recording = defaultdict(lambda: defaultdict(list))
    previous = (None, 0)
    for area, time, pmu_id, hz in sorted(samples):
        if area != previous[0] or time - previous[1] > SECOND:
            start = time
        traces_by_recording[area, start][pmu_id].append(((time - start) / SECOND, hz))
        previous = area, time
    for traces in traces_by_recording.values():
        for pmu_id, trace in traces.items():
            seconds, hz = np.array(trace).T
            traces[pmu_id] = seconds, hz, abs(hz - statistics.median(hz[:10]))
    return traces_by_recording


def reference_arrivals(traces):
    arrivals = {}
    for pmu_id, (seconds, _, deviations) in traces.items():
        for i in range(len(seconds) - 3):
            if deviations[i] <= 0.1 < min(deviations[i + 1 : i + 4]):
                arrivals[pmu_id] = np.interp(
                    0.1, deviations[i : i + 2], seconds[i : i + 2]
                )
                break
    return arrivals


def test_arrival_times_match_reference(spark, data_dir, recordings):
    samples = get_recording_samples(
        *load_tables(spark, data_dir, "recorder_readings", "pmu_sites")
    )
    expected = [
        (*recording, *arrival)
        for recording, traces in recordings.items()
        for arrival in reference_arrivals(traces).items()
    ]
    assert len(expected) > 20
    assert_same_rows(compute_wave_arrival_times(samples), expected, tolerance=1e-9)


def test_recovers_modes_despite_noise_gaps_and_spikes(spark):
    rng, rows, true_modes = random.Random(5), [], []
    for trial in range(30):
        bands = rng.sample([(0.12, 0.3), (0.5, 0.9), (1.2, 1.95)], trial % 3 + 1)
        modes = sorted(
            (rng.uniform(*band), rng.choice([-0.008, 0.02, 0.1])) for band in bands
        )
        true_modes.append(modes)
        for pmu_id, rate in enumerate([10, 10, 25, 50][: 3 + trial % 2]):
            shape = [
                cmath.rect(rng.uniform(0.01, 0.025), rng.uniform(-3, 3)) for _ in modes
            ]
            for t in (
                tick / rate - 2.73 for tick in range(int(rate * (12 + 4 / modes[0][0])))
            ):
                hz = 50 + 2e-4 * t + rng.gauss(0, 0.0006) + 0.3 * (rng.random() < 0.002)
                for amplitude, (mode_hz, damping) in zip(shape, modes * (t >= 0)):
                    pole = (
                        math.tau * mode_hz * (1j - damping / math.sqrt(1 - damping**2))
                    )
                    hz += (amplitude * cmath.exp(pole * t)).real / (
                        1 + 7 * (damping < 0)
                    )
                rows += [sample(pmu_id, 100 * trial + t, hz)] * (
                    not 4 + pmu_id < t < 4.8 + pmu_id
                )
    modes_df = oscillation_modes(
        make_dataframe(spark, "recorder_readings", rows), make_sites(spark, 4)
    )
    modes_df = modes_df.select(
        "recording_start", "mode_index", "mode_hz", "damping_ratio"
    ).distinct()
    expected = [
        (index, *mode) for modes in true_modes for index, mode in enumerate(modes, 1)
    ]
    for (_, *mode), (index, mode_hz, damping) in zip(
        sorted(collect_rows(modes_df)), expected, strict=True
    ):
        assert mode == [
            index,
            pytest.approx(mode_hz, rel=0.02),
            pytest.approx(damping, abs=0.01),
        ]


def shortest_distances(lines):
    """Return the Floyd-Warshall distance matrix for all buses and a bus-to-index mapping."""
    bus_index = {
        bus: index
        for index, bus in enumerate({bus for line in lines for bus in line[1:3]})
    }
    distances = np.where(np.eye(len(bus_index)), 0.0, math.inf)
    for _, start, end, length in lines:
        a, b = bus_index[start], bus_index[end]
        distances[a, b] = distances[b, a] = min(distances[a, b], length)
    for via in range(len(bus_index)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via]])
    return distances, bus_index


def test_locates_synthetic_wave_origins_in_archived_readings(spark):
    rng = random.Random(3)
    lines = [(n, n, (n + 1) % 5, rng.uniform(15, 60)) for n in range(5)] + [
        (5, 2, 5, 30.0)
    ]
    (distances, bus_index), rows, true_origins = shortest_distances(lines), [], []
    for trial in range(50):
        (_, start, end, length), fraction = rng.choice(lines), rng.choice(
            [0, 0.2, 0.7, 1]
        )
        true_origins.append(start if fraction < 0.5 else end)
        seconds_per_ohm = rng.uniform(0.002, 0.006)
        for pmu_id in range(6):
            start_dist, end_dist = (
                distances[bus_index[bus], bus_index[pmu_id]] for bus in (start, end)
            )
            delay = seconds_per_ohm * min(
                start_dist + fraction * length, end_dist + (1 - fraction) * length
            )
            for t in (tick / 10 for tick in range(-20, 30)):
                hz = 50 - 0.3 * max(t - delay, 0) + rng.gauss(0, 0.0006)
                rows.append(sample(pmu_id, 100 * trial + t, hz))
    # Add a wave that reaches only two PMUs, and one that also reaches a PMU with no grid lines.
    for onset, pmus in ((6000, (0, 1)), (7000, (0, 1, 6))):
        rows += [
            sample(n, onset + t / 10, 50.0 - (t > 15)) for n in pmus for t in range(20)
        ]
    archive = [
        (pmu_id, time, time, stat, hz, None, None, None)
        for pmu_id, time, stat, hz in rows
    ]
    lines_df = make_dataframe(
        spark, "grid_lines", [(*line[:3], 1.0, line[3], False) for line in lines]
    )
    locations_df = disturbance_location(
        make_dataframe(spark, "readings", archive), make_sites(spark, 7), lines_df
    )
    *located, too_few_pmus, unconnected = sorted(collect_rows(locations_df))
    assert (
        np.mean(
            [
                row[5] == origin
                for row, origin in zip(located, true_origins, strict=True)
            ]
        )
        >= 0.9
    )
    assert [too_few_pmus[2:], unconnected[2:]] == [
        (count, *[None] * 6) for count in (2, 3)
    ]
