"""Locate the origin of a recorded disturbance from its wave arrival times at the PMUs.

Propagation delay is proportional to the reactance along the path, at a rate that varies by event.
For an origin on a given line, each PMU's distance is piecewise linear in the position, with a
breakpoint where its shortest path switches to the other end of the line. The minimum misfit along
each line therefore has a closed form, and the search is exact. With few PMUs, several origins fit
about equally well. Such ties go to the bus whose surroundings have the highest total likelihood.
"""

import heapq
import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from phasorlake.analytics.recordings import (
    RECORDING_KEY,
    get_recording_samples,
    compute_wave_arrival_times,
)
from phasorlake.functions import clock, phasor
from phasorlake.plans.groups import group_slices, map_groups

# Fallback length for lines with unknown reactance.
DEFAULT_OHM = 40.0
# Size limit for the broadcast grid. The largest interconnections have about a tenth as many lines.
MAX_LINES = 1_000_000
MIN_ARRIVALS = 3

# Arrival time noise, and how far a more likely origin's misfit may exceed the minimum.
_TIMING_S, _SLACK_S = 0.002, 0.0009
_POSITIONS = np.linspace(0, 1, 42)

_RESULT_COLUMNS = {
    "arrivals": "bigint",
    "line_id": "bigint",
    "position": "double",
    "origin_pmu": "bigint",
    "origin_s": "double",
    "pace_s_ohm": "double",
    "misfit_s": "double",
}


class Grid:
    """Adjacency list of each bus's lines: ``line_id``, ``from_pmu``, ``to_pmu``, length in ohms."""

    def __init__(self, lines: DataFrame) -> None:
        reactance = col("reactance_ohm")
        length = when(phasor.is_finite(reactance) & (reactance > 0), reactance)
        edges = lines.filter("to_pmu IS NOT NULL").select(
            "line_id", "from_pmu", "to_pmu", length.otherwise(DEFAULT_OHM)
        )
        if edges.count() > MAX_LINES:
            raise ValueError(f"a grid may have at most {MAX_LINES} lines")
        self.lines_at = defaultdict(list)
        for line in map(tuple, edges.collect()):
            for bus in line[1:3]:
                self.lines_at[bus].append(line)

    def distances(self, source: int, targets: set[int]) -> dict[int, float]:
        """Return shortest distances from a bus (Dijkstra), stopping once all ``targets`` are reached."""
        shortest = {}
        heap = [(0.0, source)]
        remaining = set(targets)
        while heap and remaining:
            distance, bus = heapq.heappop(heap)
            if bus not in shortest:
                shortest[bus] = distance
                remaining.discard(bus)
                for _, start, end, length in self.lines_at.get(bus, ()):
                    heapq.heappush(
                        heap, (distance + length, end if start == bus else start)
                    )
        return shortest


def _fit_along_line(
    end_distances: np.ndarray, length: float, times: np.ndarray
) -> np.ndarray:
    """Return the position, origin time, delay per ohm and misfit of candidate origins on a line.

    The rows for ``_POSITIONS`` come first, followed by every position that could minimize the
    misfit. ``end_distances`` holds each PMU's distance from the line's two ends.
    """

    def compute_distances(positions: np.ndarray) -> np.ndarray:
        offsets = positions[:, None] * length
        return np.minimum(
            end_distances[0] + offsets, end_distances[1] + length - offsets
        )

    def demean(values: np.ndarray) -> np.ndarray:
        return values - values.mean(axis=-1, keepdims=True)

    breakpoints = np.unique(
        np.clip([0, 1, *((end_distances[1] - end_distances[0]) / length + 1) / 2], 0, 1)
    )
    # Within a segment, the delay is a non-negative combination of the distances at its breakpoints.
    segments = np.column_stack([breakpoints[:-1], breakpoints[1:]])
    design = np.stack([demean(compute_distances(side)) for side in segments.T], axis=2)
    weights = np.linalg.pinv(design, 1e-9) @ demean(times)
    is_interior = (weights > 0).all(axis=1)
    interior_minima = np.sum(weights * segments, axis=1)[is_interior] / weights[
        is_interior
    ].sum(axis=1)

    positions = np.concatenate(
        [_POSITIONS, breakpoints, np.clip(interior_minima, 0, 1)]
    )
    distances = compute_distances(positions)
    sum_squares = np.maximum(np.sum(demean(distances) ** 2, axis=1), 1e-9)
    delays_per_ohm = np.maximum(demean(distances) @ demean(times), 0) / sum_squares
    origin_times = times - delays_per_ohm[:, None] * distances
    return np.column_stack(
        [positions, origin_times.mean(axis=1), delays_per_ohm, origin_times.std(axis=1)]
    )


def locate(grid: Grid, pmus: list[int], times: np.ndarray) -> tuple | None:
    """Return the origin's line, position, nearer bus, time, delay per ohm and misfit.

    Return None if there are too few arrivals or no line is connected to all of the PMUs.
    """
    lines = sorted({line for pmu in pmus for line in grid.lines_at.get(pmu, ())})
    buses = {bus for line in lines for bus in line[1:3]}
    pmu_distances = [grid.distances(pmu, buses) for pmu in pmus]
    lines = [
        line for line in lines if all(line[1] in by_bus for by_bus in pmu_distances)
    ]
    if len(pmus) < MIN_ARRIVALS or not lines:
        return None
    best_by_bus = {}
    log_evidence = defaultdict(lambda: -math.inf)
    for line_id, start, end, length in lines:
        end_distances = np.array(
            [[by_bus[bus] for by_bus in pmu_distances] for bus in (start, end)]
        )
        fits = _fit_along_line(end_distances, length, times)
        log_likelihoods = -len(pmus) * (fits[: len(_POSITIONS), 3] / _TIMING_S) ** 2 / 2
        for bus, is_near in ((start, fits[:, 0] <= 0.5), (end, fits[:, 0] > 0.5)):
            position, *fit = fits[is_near][fits[is_near, 3].argmin()]
            candidate = fit[-1], (line_id, position, bus, *fit)
            best_by_bus[bus] = min(candidate, best_by_bus.get(bus, candidate))
            # Positions beyond the outermost PMUs all fit equally well, so they add no evidence.
            if start in pmus and end in pmus:
                near_log_likelihoods = log_likelihoods[is_near[: len(_POSITIONS)]]
                log_evidence[bus] = np.logaddexp.reduce(
                    [log_evidence[bus], *near_log_likelihoods]
                )
    min_misfit = min(best_by_bus.values())[0]
    tied_buses = [
        bus
        for bus, (misfit, _) in best_by_bus.items()
        if misfit <= min_misfit + _SLACK_S
    ]
    return best_by_bus[
        max(
            tied_buses,
            key=lambda bus: (log_evidence[bus], bus in pmus, -best_by_bus[bus][0]),
        )
    ][1]


def _locate_recordings(
    arrivals: pa.Table, recordings: np.ndarray, grid: Broadcast
) -> dict:
    slices, results = group_slices(recordings), []
    for rows in slices:
        pmus = arrivals["pmu_id"][rows].to_pylist()
        times = arrivals["arrival_s"][rows].to_numpy()
        results.append(
            (
                len(pmus),
                *(
                    locate(grid.value, pmus, times)
                    or [None] * (len(_RESULT_COLUMNS) - 1)
                ),
            )
        )
    key_columns = {
        name: arrivals[name].take([rows.start for rows in slices])
        for name in RECORDING_KEY
    }
    return key_columns | dict(zip(_RESULT_COLUMNS, zip(*results)))


def disturbance_location(
    readings: DataFrame, sites: DataFrame, lines: DataFrame
) -> DataFrame:
    """Locate the disturbance origin for each recording with at least one wave arrival.

    ``readings`` may come from disturbance recorders or from the archive. The origin lies on
    ``line_id``, at a ``position`` from 0 (its ``from_pmu``) to 1, and ``origin_pmu`` is the nearer
    end. ``origin_arrival`` is the wave's start time and ``pace_s_ohm`` its delay per ohm.
    ``misfit_s`` is the RMS error of the fitted arrival times, within a millisecond of the minimum.
    All six are null with fewer than three ``arrivals``, or if no line is connected to all of those
    PMUs.
    """
    arrivals = compute_wave_arrival_times(get_recording_samples(readings, sites))
    locate_batch = partial(
        _locate_recordings, grid=lines.sparkSession.sparkContext.broadcast(Grid(lines))
    )
    result_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_COLUMNS.items()
    )
    schema = f"grid_area string, recording_start timestamp, {result_fields}"
    origin_time = clock.add_microseconds(
        "recording_start", expr("bigint(rint(origin_s * 1e6))")
    )
    locations = map_groups(arrivals, RECORDING_KEY, locate_batch, schema, ["pmu_id"])
    return locations.withColumn("origin_s", origin_time).withColumnRenamed(
        "origin_s", "origin_arrival"
    )
