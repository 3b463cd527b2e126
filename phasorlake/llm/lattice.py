"""Locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table randomly projects a vector to a few blocks of eight coordinates and quantizes each
block to the nearest point of E8, the densest lattice in eight dimensions. Similar vectors near a
cell boundary often land in different cells, so each vector is also assigned to its nearest
neighbouring cells (multi-probe LSH).
"""

import math
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

from phasorlake.llm.texts import mix64

# Cell width as a multiple of the maximum distance between matching vectors.
_WIDTH_PER_DISTANCE = 7.5
_MAX_CELL_WIDTH = 2.5
_TRIAL_PAIRS = 4000


def _build_e8_roots() -> np.ndarray:
    """Return the 240 shortest vectors of E8: the offsets from a lattice point to its neighbours."""
    axes = np.eye(8)
    signs = list(product((-1, 1), repeat=2))
    int_roots = [
        s * axes[i] + t * axes[j]
        for i, j in combinations(range(8), 2)
        for s, t in signs
    ]
    half_int_roots = [
        root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array([*int_roots, *half_int_roots])


ROOTS = _build_e8_roots()


def _find_nearest_d8(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(errors[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        errors[odd_rows, max_error_cols] < 0, -1, 1
    )
    return rounded


def find_nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row of eight coordinates (Conway and Sloane, 1982)."""
    d8 = _find_nearest_d8(points)
    shifted_d8 = _find_nearest_d8(points - 0.5) + 0.5
    use_d8 = np.square(points - d8).sum(axis=1) <= np.square(points - shifted_d8).sum(
        axis=1
    )
    return np.where(use_d8[:, None], d8, shifted_d8)


def get_probe_cells(points: np.ndarray, probes: int) -> np.ndarray:
    """Return the hashes of each row's own cell and its ``probes - 1`` nearest neighbour cells."""
    num_points = len(points)
    num_blocks = points.shape[1] // 8
    nearest = find_nearest_e8(points.reshape(-1, 8))
    # The hash is linear in the doubled coordinates, so a neighbour's hash takes one addition.
    multipliers = mix64(np.arange(1, 8 * num_blocks + 1, dtype=np.uint64)).view(
        np.int64
    )
    hash_deltas = (
        multipliers.reshape(num_blocks, 8) @ (2 * ROOTS).astype(np.int64).T
    ).ravel()
    cells = [(2 * nearest).astype(np.int64).reshape(num_points, -1) @ multipliers]
    probe_scores = ((points.reshape(-1, 8) - nearest) @ ROOTS.T).reshape(num_points, -1)
    for _ in range(probes - 1):
        best_probes = probe_scores.argmax(axis=1)
        probe_scores[np.arange(num_points), best_probes] = -np.inf
        cells.append(cells[0] + hash_deltas[best_probes])
    return np.stack(cells, axis=1)


class LatticeHash(NamedTuple):
    """A family of LSH tables, each of which assigns a vector to ``probes`` cells."""

    tables: int
    blocks: int
    width: float
    probes: int = 4
    seed: int = 0

    @classmethod
    def for_recall(
        cls, min_cosine: float, recall: float, num_rows: int
    ) -> "LatticeHash":
        """Build a family that reaches ``recall`` at ``min_cosine``, and higher for closer pairs.

        Cells get finer as ``num_rows`` grows, to limit collisions between unrelated vectors. The
        number of tables compensates, based on the single-table collision probability estimated
        from simulated pairs at the threshold.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        width = min(
            _WIDTH_PER_DISTANCE * math.sqrt(2 - 2 * min_cosine), _MAX_CELL_WIDTH
        )
        cells_per_block = (math.sqrt(4 * math.pi) / width) ** 8
        family = cls(
            1, max(2, math.ceil(math.log(max(num_rows, 1), cells_per_block))), width
        )
        shape = 2, _TRIAL_PAIRS, 8 * family.blocks
        first, noise = np.random.default_rng(family.seed).standard_normal(shape) / width
        second = min_cosine * first + math.sqrt(1 - min_cosine**2) * noise
        left = get_probe_cells(first, family.probes)
        right = get_probe_cells(second, family.probes)
        hits = (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).sum()
        if not hits:
            raise ValueError("min_cosine is too low for lattice hashing")
        return family._replace(
            tables=math.ceil(math.log(1 - recall, 1 - hits / _TRIAL_PAIRS))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's 64-bit cell hashes across all tables."""
        dimensions = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimensions])
        cells = []
        for _ in range(self.tables):
            projection = rng.standard_normal((dimensions, 8 * self.blocks)) / self.width
            points = unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            cells.append(get_probe_cells(points, self.probes) + rng.integers(1 << 62))
        return np.hstack(cells)
