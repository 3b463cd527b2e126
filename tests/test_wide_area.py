"""Tests wide-area events against a brute-force search and state estimates against a dense solver."""

import cmath
from collections import defaultdict

import numpy as np

from phasorlake.functions.clock import SECOND
from phasorlake.queries import grid
from phasorlake.sources.tables import load
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    all_finite,
    reference_samples,
    collect_rows,
)


def test_wide_area_events_match_reference(spark, data_dir):
    nominal_hz_by_pmu = dict(
        collect_rows(
            load(spark, data_dir, "pmu_sites").select("pmu_id", "nominal_hz").dropna()
        )
    )
    connected_pmus = {
        row[1:3] for row in collect_rows(load(spark, data_dir, "grid_lines"))
    }
    excursions = defaultdict(list)
    for pmu_id, samples in reference_samples(load(spark, data_dir, "readings")).items():
        for time, freq_hz in samples.items():
            if (
                deviation := abs(freq_hz - nominal_hz_by_pmu.get(pmu_id, freq_hz))
            ) > 0.1:
                excursions[time // SECOND, pmu_id].append((time, pmu_id, deviation))
    edges = [
        (a, b)
        for a in excursions
        for b in excursions
        if abs(a[0] - b[0]) <= 1 and (a[1] == b[1] or (a[1], b[1]) in connected_pmus)
    ]

    expected = []
    for component in reference_connected_components(excursions, edges):
        times, pmus, deviations = zip(
            *sorted(sample for node in component for sample in excursions[node])
        )
        expected.append(
            (times[0], pmus[0], times[-1], len(set(pmus)), len(times), max(deviations))
        )
    assert_same_rows(grid.wide_area_events(spark, data_dir), expected)


def first_phasor(phases):
    polar = list(phases[0].values()) if phases and phases[0] else [None]
    return cmath.rect(*polar) if all_finite(*polar) else None
