"""Model tests using held-out data or synthetic signals with known ground truth."""

import cmath
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import explode, expr, rand
from phasorlake.functions.clock import MILLISECOND, SECOND
from phasorlake.jobs import studies
from phasorlake.models import anomalies, classifier, clusters, estimation, forecast
from phasorlake.models.origins import event_origins
from phasorlake.models.swings import swing_modes
from phasorlake.plans.groups import map_groups
from phasorlake.sources.store import Store
from phasorlake.sources.tables import load, load_tables
from tests.odd_rows import MIDNIGHT
from tests.support import (
    assert_same_rows,
    make_dataframe,
    all_finite,
    reference_samples,
    collect_rows,
)

UNCERTAINTY_COLUMNS = "distance_s", "expected_error"


def make_reading(pmu_id, seconds, freq_hz=50.0, voltages=(), stat=0, rocof=0.0):
    time = (
        MIDNIGHT
        + int(seconds * 1_000 + 0.5 if seconds >= 0 else seconds * 1_000 - 0.5)
        * MILLISECOND
    )
    return (
        pmu_id,
        time,
        time,
        stat,
        freq_hz,
        rocof,
        [cmath.polar(v) for v in voltages],
        [],
    )


def make_sites(spark, count):
    return make_dataframe(
        spark, "pmu_sites", [(n, "e", n, None, "area", 50, 1e3) for n in range(count)]
    )


def make_line_chain(spark, *reactances):
    return make_dataframe(
        spark,
        "grid_lines",
        [(10 + n, n, n + 1, 1.0, x, True) for n, x in enumerate(reactances)],
    )


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir, tmp_path):
    readings = load(spark, data_dir, "readings")
    observations = defaultdict(dict)
    for pmu_id, time, _, stat, freq_hz, rocof, voltages, _ in collect_rows(readings):
        values = (
            freq_hz,
            rocof,
            voltages[0]["magnitude"] if voltages and voltages[0] else None,
        )
        if stat is not None and not stat & 0xE000 and all_finite(*values):
            observations[pmu_id][time] = values
    expected = []
    for pmu_id, rows in observations.items():
        x, scores = np.array(list(rows.values())), [None] * len(rows)
        if (
            len(x) >= 30
            and np.ptp(x, axis=0).all()
            and np.linalg.det(np.corrcoef(x.T)) >= 1e-6
        ):
            centred = x - x.mean(axis=0)
            scores = np.sum(
                centred @ np.linalg.inv(np.cov(x.T, bias=True)) * centred, axis=1
            ).tolist()
        expected += [
            (pmu_id, time, len(rows), score) for time, score in zip(rows, scores)
        ]
    assert_same_rows(
        studies.score_anomalies(readings, str(tmp_path)), expected, tolerance=1e-7
    )
    assert Store(spark, str(tmp_path)).read("profiles").count() == len(observations)


def test_undersampled_or_degenerate_profiles_yield_null_scores(spark):
    noise = random.Random(7).random
    undersampled = [
        make_reading(1, t, noise(), [noise()], rocof=noise()) for t in range(29)
    ]
    constant = [make_reading(2, t, noise(), [0.1], rocof=noise()) for t in range(50)]
    collinear = [make_reading(3, t, t / 7, [noise()], rocof=t / 3) for t in range(50)]
    observations = anomalies.select_observations(
        make_dataframe(spark, "readings", undersampled + constant + collinear)
    )
    scores = anomalies.anomaly_scores(
        observations, anomalies.fit_profiles(observations)
    )
    assert [row[3] for row in collect_rows(scores)] == [None] * 129


def test_classifier_is_accurate_and_persisted_without_label_leakage(
    spark, data_dir, tmp_path
):
    readings, windows = load_tables(spark, data_dir, "readings", "review_windows")
    predictions = studies.classify_disturbances(readings, windows, str(tmp_path))
    series = reference_samples(readings)
    sample_counts = [
        (window_id, sum(start <= t < end for t in series[pmu]))
        for window_id, pmu, start, end, _ in collect_rows(windows)
    ]
    assert_same_rows(
        predictions.select("window_id", "samples"),
        [row for row in sample_counts if row[1] >= 10],
    )

    is_correct = [
        label == predicted
        for *_, label, predicted in collect_rows(predictions.filter("usage = 'test'"))
    ]
    metrics = (
        Store(spark, str(tmp_path)).read("accuracy").filter("label IS NULL").first()
    )
    assert metrics.accuracy == pytest.approx(np.mean(is_correct))
    assert metrics.accuracy >= 0.75

    mislabelled_windows = windows.withColumn(
        "disturbance", expr("if(window_id % 5 = 0, 'wrong', disturbance)")
    )
    features = classifier.window_features(
        readings.repartition(3), mislabelled_windows
    ).cache()
    for model in (
        classifier.fit_classifier(features),
        studies.load_classifier(spark, str(tmp_path)),
    ):
        new_predictions = classifier.classify(features, model)
        assert_same_rows(
            new_predictions.select("window_id", "predicted"),
            predictions.select("window_id", "predicted"),
        )


@pytest.mark.parametrize("label", [None, "fault"])
def test_classifier_handles_unlabelled_or_single_class_data(spark, tmp_path, label):
    readings = make_dataframe(
        spark, "readings", [make_reading(1, t / 10) for t in range(20)]
    )
    windows = make_dataframe(
        spark, "review_windows", [(1, 1, MIDNIGHT, MIDNIGHT + SECOND, label)]
    )
    assert (
        studies.classify_disturbances(readings, windows, str(tmp_path))
        .first()
        .predicted
        == label
    )


def test_clusters_converge_and_explain_feature_variance(spark, data_dir, tmp_path):
    readings = load(spark, data_dir, "readings")
    windows = defaultdict(list)
    for pmu_id, samples in reference_samples(readings).items():
        for time, freq_hz in samples.items():
            windows[pmu_id, time - time % (5 * SECOND)].append(freq_hz)
    expected = [
        (*key, f[0] - min(f), max(f) - f[0], np.abs(np.diff(f)).mean())
        for key, f in windows.items()
        if len(f) >= 10
    ]
    rows = collect_rows(studies.cluster_disturbances(readings, str(tmp_path)))
    assert_same_rows([row[:5] for row in rows], expected, tolerance=1e-9)

    features = np.array([row[2:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(6)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )
    saved_centroids = Store(spark, str(tmp_path)).read("centres").drop("windows")
    assert_same_rows(
        saved_centroids,
        [(n, *centroid) for n, centroid in enumerate(centroids)],
        tolerance=1e-9,
    )


def test_non_convergence_is_reported(spark, monkeypatch):
    features = (
        spark.range(200)
        .select(rand(1), rand(2), rand(3))
        .toDF(*clusters.SHAPE_FEATURES)
    )
    with pytest.warns(UserWarning, match="no settled clusters"):
        clusters.assign_clusters(features, attempts=1, max_iterations=1)
    monkeypatch.setattr(estimation, "_MAX_STEPS", 1)
    readings = make_dataframe(spark, "readings", [make_reading(0, 0, voltages=[1.0])])
    with pytest.raises(PythonException, match="has not settled"):
        estimation.state_estimation(readings, make_line_chain(spark, 1.0)).collect()


def test_forecast_beats_persistence_baseline_without_lookahead(
    spark, sample_dir, tmp_path
):
    readings = load(spark, sample_dir, "readings")
    step = 100 * MILLISECOND
    cases = [
        (pmu_id, time, freq_hz, samples[time + 2 * step])
        for pmu_id, samples in reference_samples(readings).items()
        for time, freq_hz in samples.items()
        if all(time + offset * step in samples for offset in (-2, -1, 2))
    ]
    cutoff = sorted(case[1] for case in cases)[math.ceil(len(cases) * 7 / 10) - 1]
    forecasts = studies.forecast_frequency(readings, str(tmp_path))
    assert_same_rows(
        forecasts.drop("forecast_hz"), [case for case in cases if case[1] > cutoff]
    )
    errors = Store(spark, str(tmp_path)).read("errors").first()
    assert errors.forecast_error_hz < 0.8 * errors.persistence_error_hz

    forecast_time = forecasts.selectExpr("unix_micros(min(event_time))").first()[0]
    perturbed_columns = {
        name: expr(f"{name} + int(unix_micros(event_time) > {forecast_time})")
        for name in ("freq_hz", "rocof_hz_s")
    }
    new_forecasts = forecast.forecast(
        forecast.forecast_cases(readings.withColumns(perturbed_columns)),
        studies.load_forecast_model(spark, str(tmp_path)),
    )
    assert_same_rows(
        *(
            df.filter(f"unix_micros(event_time) = {forecast_time}").drop("actual_hz")
            for df in (new_forecasts, forecasts)
        )
    )


def damped_oscillation(seconds, hz, damping):
    phase = math.tau * hz * seconds
    return math.exp(-damping * phase / math.sqrt(1 - damping**2)) * math.cos(phase)


def test_detects_growing_and_low_frequency_modes_across_gaps(spark):
    true_modes = [(10, 0.8, -0.03), (60, 0.12, 0.02)]
    shape = [1.0, -0.7, 0.5]
    rng = random.Random(9)
    rows = [
        make_reading(
            pmu_id,
            100 * index + t,
            50 + 0.03 * amplitude * damped_oscillation(t, *mode) + rng.gauss(0, 0.0005),
        )
        for index, (seconds, *mode) in enumerate(true_modes)
        for pmu_id, amplitude in enumerate(shape)
        for t in (tick / 10 for tick in range(10 * seconds))
        if not (pmu_id == 1 and 3 <= t < 5 or pmu_id == 2 and t == 7)
    ]
    modes = swing_modes(make_dataframe(spark, "readings", rows), make_sites(spark, 3))
    for mode, (_, *expected) in zip(
        modes.orderBy("start_time").collect(), true_modes, strict=True
    ):
        assert [mode.mode_hz, mode.damping_ratio] == pytest.approx(expected, abs=0.003)
        actual_shape = [
            cmath.rect(pmu.magnitude, math.radians(pmu.phase_deg)) for pmu in mode.shape
        ]
        assert mode.poorly_damped and actual_shape == pytest.approx(shape, abs=0.05)


def make_ringdown_readings(onset, duration_s, hz, damping):
    return [
        make_reading(
            pmu_id,
            onset + tick / 10,
            50 + 0.04 * amplitude * damped_oscillation(tick / 10, hz, damping),
        )
        for pmu_id, amplitude in enumerate([1.0, -0.7])
        for tick in range(round(10 * duration_s))
    ]


def collect_timed_modes(spark, rows):
    modes = swing_modes(make_dataframe(spark, "readings", rows), make_sites(spark, 2))
    start_s_expr = f"(unix_micros(start_time) - {MIDNIGHT}) / 1e6"
    return np.array(
        sorted(modes.selectExpr(start_s_expr, "span_s", "mode_hz", "fit").collect())
    )


@pytest.mark.parametrize(("seconds", "hz"), [(3.6, 1.3), (18, 0.12)])
def test_swing_modes_are_invariant_to_time_shifts(spark, seconds, hz):
    onsets = [300, 1200 - seconds / 2, 2400 - seconds + 1, 3600 - 1]
    modes = collect_timed_modes(
        spark,
        [
            row
            for onset in onsets
            for row in make_ringdown_readings(onset, seconds, hz, 0.02)
        ],
    )
    assert modes[:, 2] == pytest.approx([hz] * len(onsets), abs=0.003)
    modes[:, 0] -= onsets
    assert np.allclose(modes, modes[0])


def test_swing_spanning_multiple_blocks_is_covered_without_overlap(spark):
    starts, spans, hz, _ = collect_timed_modes(
        spark, make_ringdown_readings(598.5, 1300, 0.7, 0)
    ).T
    gaps = np.append(starts, 598.5 + 1300) - np.append(598.5, starts + spans)
    assert 0 <= gaps.min() and gaps.max() < 1
    assert hz == pytest.approx(0.7, abs=0.003)


def test_steady_state_samples_are_filtered_before_fitting(spark, monkeypatch):
    input_counts, rng = [], random.Random(7)

    def spy_map_groups(points, *args):
        input_counts.append(points.count())
        return map_groups(points, *args)

    monkeypatch.setattr("phasorlake.models.swings.map_groups", spy_map_groups)
    ticks = [*range(4000, 5950), *range(6050, 8000)]
    steady_rows = [
        make_reading(n, tick / 10, 50 + rng.gauss(0, 0.0005))
        for n in (0, 1)
        for tick in ticks
    ]
    modes = collect_timed_modes(
        spark, steady_rows + make_ringdown_readings(595, 10, 0.8, 0.02)
    )
    assert input_counts[0] <= 2 * 200
    assert modes[:, 2] == pytest.approx([0.8], abs=0.003)


def test_detected_modes_match_analyst_labels(spark, sample_dir):
    tables = "readings", "pmu_sites", "review_windows"
    readings, sites, windows = load_tables(
        spark, sample_dir.with_name("sf0.1"), *tables
    )
    swings = defaultdict(list)
    detections = defaultdict(list)
    modes = swing_modes(readings, sites).withColumn("pmu_id", explode("shape.pmu_id"))
    for pmu_id, start, span_s in collect_rows(
        modes.select("pmu_id", "start_time", "span_s")
    ):
        swings[pmu_id].append((start, start + span_s * SECOND))
    windows_with_area = windows.join(
        sites.filter("grid_area IS NOT NULL"), "pmu_id", "left_semi"
    )
    for pmu_id, _, start, end, label in collect_rows(windows_with_area):
        detections[label].append(
            any(min(end, b) - max(start, a) >= SECOND for a, b in swings[pmu_id])
        )
    assert np.mean(detections["oscillation"]) >= 0.85
    assert np.mean(detections["normal"]) <= 0.03


def test_recovers_modes_of_synthetic_ringdown(spark):
    rng = random.Random(8)
    slow_shape = [1.0, -0.6, 0.3]
    fast_shape = [0.2, 1.0, -0.9]
    rows = []
    for pmu_id, rate in enumerate([10, 25, 50, 10]):
        for tick in range(-10 * rate, 10 * rate):
            t = tick / rate
            freq_hz = 50 + rng.gauss(0, 0.0005 if pmu_id < 3 else 0.002)
            if t >= 0 and pmu_id < 3:
                freq_hz += 0.08 * slow_shape[pmu_id] * damped_oscillation(
                    t, 0.4, 0.03
                ) + 0.05 * fast_shape[pmu_id] * damped_oscillation(t, 1.1, 0.08)
            rows.append(make_reading(pmu_id, t, freq_hz + (0.4 if tick == 33 else 0)))
    slow, fast = (
        swing_modes(make_dataframe(spark, "readings", rows), make_sites(spark, 4))
        .orderBy("mode_hz")
        .collect()
    )
    assert (
        slow.mode_hz,
        slow.damping_ratio,
        fast.mode_hz,
        fast.damping_ratio,
    ) == pytest.approx((0.4, 0.03, 1.1, 0.08), abs=0.005)
    assert (slow.poorly_damped, fast.poorly_damped) == (True, False)
    for mode, shape in ((slow, slow_shape), (fast, fast_shape)):
        actual_shape = [
            cmath.rect(pmu.magnitude, math.radians(pmu.phase_deg)) for pmu in mode.shape
        ]
        assert actual_shape == pytest.approx(shape, abs=0.05)


def test_locates_origin_of_synthetic_wave(spark):
    # The wave takes 2 ms per ohm, and begins 10 ohms along the 40-ohm line from bus 2 to bus 1.
    distances_ohms = [50, 30, 10, 40, 100]
    rows = [
        make_reading(
            pmu_id,
            tick / 50,
            50
            - 0.3 * max(tick / 50 - 0.002 * ohms, 0)
            + (0.5 if (pmu_id, tick) == (4, 3) else 0),
        )
        for pmu_id, ohms in enumerate(distances_ohms)
        for tick in range(-50, 100)
    ]
    rows += [make_reading(0, 100, 49.0)]
    rows += [
        make_reading(n, 200 + t / 10, 50 - t / (10 + n))
        for n in (0, 1)
        for t in range(9)
    ]
    lines = make_line_chain(spark, 20.0, 40.0, 30.0, 60.0)
    events = event_origins(
        make_dataframe(spark, "readings", rows), make_sites(spark, 5), lines
    )
    event, *inconclusive_events = events.orderBy("start_time").collect()
    assert [
        (row.finding, row.origin_pmu, row.line_share) for row in inconclusive_events
    ] == [
        ("no_arrival", None, None),
        ("nearest_bus", 0, None),
    ]
    assert (event.origin_pmu, event.line_id, event.toward_pmu, event.pmu_count) == (
        2,
        11,
        1,
        5,
    )
    assert (event.line_share, event.us_per_ohm) == pytest.approx(
        (0.25, 2_000), rel=0.01
    )
