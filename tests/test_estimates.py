"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import defaultdict

import numpy as np

from phasorlake.functions.clock import DAY, HOUR, SECOND
from phasorlake.operators.binding import bind_records
from phasorlake.operators.frames import validate_frames
from phasorlake.queries import grid, records
from phasorlake.sources.tables import load
from tests.support import reference_samples, collect_rows


def assert_quantiles(estimates, probabilities, values):
    values, n = sorted(values), len(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = math.floor((probability - 0.002) * n)
        max_rank = math.ceil((probability + 0.002) * n)
        assert values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]


def test_frequency_quantiles(spark, data_dir):
    area_by_pmu = dict(
        collect_rows(load(spark, data_dir, "pmu_sites").select("pmu_id", "grid_area"))
    )
    groups = defaultdict(list)
    for pmu_id, samples in reference_samples(load(spark, data_dir, "readings")).items():
        for time, freq_hz in samples.items():
            groups[area_by_pmu.get(pmu_id), time // DAY].append(freq_hz)
    result_df = grid.frequency_quantiles(spark, data_dir)
    for area, day, count, *estimates in collect_rows(
        result_df.selectExpr(
            "grid_area", "unix_date(event_date)", *result_df.columns[2:]
        )
    ):
        values = groups.pop((area, day))
        assert count == len(values)
        assert_quantiles(estimates, (0.01, 0.5, 0.99), values)
    assert not groups


def test_latency_quantiles(spark, data_dir):
    records_df = bind_records(load(spark, data_dir, "frames")).join(
        load(spark, data_dir, "device_sessions"), "stream_id"
    )
    groups = defaultdict(list)
    for endpoint_id, event_time, received_at in collect_rows(
        records_df.select("endpoint_id", "event_time", "received_at").dropna()
    ):
        groups[endpoint_id].append(received_at - event_time)
    for endpoint_id, count, slow_count, *estimates in collect_rows(
        records.latency_quantiles(spark, data_dir)
    ):
        latencies = groups.pop(endpoint_id)
        assert (count, slow_count) == (
            len(latencies),
            sum(latency > SECOND for latency in latencies),
        )
        assert_quantiles(estimates, (0.5, 0.95, 0.99), latencies)
    assert not groups


def test_distinct_traffic(spark, data_dir):
    groups = defaultdict(list)
    for stream_id, _, data, received_at in collect_rows(
        validate_frames(load(spark, data_dir, "frames"))
    ):
        for resolution, bucket_size in (("hour", HOUR), ("day", DAY)):
            groups[resolution, received_at - received_at % bucket_size].append(
                (data, stream_id)
            )
    for resolution, bucket_start, count, *estimates in collect_rows(
        records.distinct_traffic(spark, data_dir)
    ):
        rows = groups.pop((resolution, bucket_start))
        assert count == len(rows)
        for estimate, values in zip(estimates, zip(*rows)):
            assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))
    assert not groups


def test_trend_compression_reduces_points_within_tolerance(spark, data_dir):
    series = reference_samples(load(spark, data_dir, "readings"))
    compressed = defaultdict(dict)
    for pmu_id, time, freq_hz in sorted(
        collect_rows(grid.trend_compression(spark, data_dir))
    ):
        assert time not in compressed[pmu_id] and series[pmu_id][time] == freq_hz
        compressed[pmu_id][time] = freq_hz
    for pmu_id, samples in series.items():
        times = np.array(list(samples))
        gap_indices = np.flatnonzero(np.diff(times) > SECOND)
        assert set(times[[0, -1, *gap_indices, *(gap_indices + 1)]]) <= set(
            compressed[pmu_id]
        )
        reconstructed = np.interp(
            times, list(compressed[pmu_id]), list(compressed[pmu_id].values())
        )
        assert np.abs(reconstructed - list(samples.values())).max() <= 0.005 + 1e-9
    assert sum(map(len, compressed.values())) < sum(map(len, series.values())) / 2
