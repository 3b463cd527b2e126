"""Vectorized operations on compressed sets of integers in ``[0, SLOTS)``.

As in a Roaring bitmap container, a set is stored as a sorted array of 16-bit members (sparse) when
that is smaller than one bit per slot, and as a bitmap (dense) otherwise. The byte length
identifies the encoding.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phasorlake.llm.texts import unflatten_bytes, flatten_bytes

SLOTS = 4096

_BITMAP_BYTES = SLOTS // 8
_MEMBER_DTYPE = np.dtype("<u2")
_MIN_DENSE_CARDINALITY = _BITMAP_BYTES // _MEMBER_DTYPE.itemsize
# Target number of sets to hold as uncompressed bitmaps at a time.
_EXPANDED = 16_384


def _pack_sets(
    sizes: np.ndarray, sparse_members: np.ndarray, dense_bits: np.ndarray
) -> pa.Array:
    is_dense = sizes >= _MIN_DENSE_CARDINALITY
    lengths = np.append(
        sizes[~is_dense] * _MEMBER_DTYPE.itemsize,
        np.full(len(dense_bits), _BITMAP_BYTES),
    )
    data = np.append(sparse_members.astype(_MEMBER_DTYPE).view(np.uint8), dense_bits)
    indices = (
        np.where(
            is_dense, np.cumsum(is_dense) + np.sum(~is_dense), np.cumsum(~is_dense)
        )
        - 1
    )
    return unflatten_bytes(data, np.append(0, np.cumsum(lengths))).take(indices)


def _unpack_sets(
    sets: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse members and their set indices, then the dense sets' indices and bitmaps."""
    lengths = pc.binary_length(sets).to_numpy()
    sparse_indices = np.flatnonzero(lengths < _BITMAP_BYTES)
    dense_indices = np.flatnonzero(lengths == _BITMAP_BYTES)
    sets = sets.cast(pa.large_binary())
    sparse_bytes, bits = (
        flatten_bytes(sets.take(indices))[0]
        for indices in (sparse_indices, dense_indices)
    )
    set_indices = np.repeat(
        sparse_indices, lengths[sparse_indices] // _MEMBER_DTYPE.itemsize
    )
    return (
        sparse_bytes.view(_MEMBER_DTYPE),
        set_indices,
        dense_indices,
        bits.reshape(-1, _BITMAP_BYTES),
    )


def _bits(slots: np.ndarray, set_indices: np.ndarray, count: int) -> np.ndarray:
    """Build one bitmap row for each of ``count`` sets. Members must be unique within a set."""
    bits = np.zeros(count * _BITMAP_BYTES, np.uint8)
    np.add.at(
        bits,
        set_indices * _BITMAP_BYTES + (slots >> 3),
        (1 << (slots & 7)).astype(np.uint8),
    )
    return bits.reshape(-1, _BITMAP_BYTES)


def _find_set_bits(bits: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits in the flattened array."""
    byte_indices = np.flatnonzero(bits.ravel() > 0)
    bit_indices = np.flatnonzero(
        np.unpackbits(bits.ravel()[byte_indices], bitorder="little").view(bool)
    )
    return byte_indices[bit_indices >> 3] << 3 | bit_indices & 7


def _count_set_bits(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64)).sum(1, dtype=np.int64)


def from_members(slots: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build sets of the given sizes from their concatenated members, ascending within each set."""
    is_dense = sizes >= _MIN_DENSE_CARDINALITY
    dense_mask = np.repeat(is_dense, sizes)
    num_dense = np.count_nonzero(is_dense)
    bits = _bits(
        slots[dense_mask], np.repeat(np.arange(num_dense), sizes[is_dense]), num_dense
    )
    return _pack_sets(sizes, slots[~dense_mask], bits)


def members(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all members, in no particular order, and the index of the set each belongs to."""
    sparse_members, set_indices, dense_indices, bits = _unpack_sets(sets)
    rows, slots = np.divmod(_find_set_bits(bits), SLOTS)
    return np.append(sparse_members, slots), np.append(set_indices, dense_indices[rows])


def popcount(sets: pa.Array) -> np.ndarray:
    """Return the cardinality of each set."""
    _, set_indices, dense_indices, bits = _unpack_sets(sets)
    counts = np.bincount(set_indices, minlength=len(sets))
    counts[dense_indices] = _count_set_bits(bits)
    return counts


def union(sets: pa.Array, run_starts: np.ndarray) -> pa.Array:
    """Return the union of each run of sets, given the runs' start indices. Runs must be non-empty."""
    merged = [pa.array([], pa.large_binary())]
    chunks = np.split(
        run_starts, np.flatnonzero(np.diff(run_starts // _EXPANDED, prepend=-1))
    )[1:]
    for chunk, stop in zip(chunks, [*(chunk[0] for chunk in chunks[1:]), len(sets)]):
        sparse_members, set_indices, dense_indices, dense_bits = _unpack_sets(
            sets[chunk[0] : stop]
        )
        bits = _bits(sparse_members, set_indices, stop - chunk[0])
        bits[dense_indices] = dense_bits
        bits = np.bitwise_or.reduceat(bits.view(np.uint64), chunk - chunk[0]).view(
            np.uint8
        )
        sizes = _count_set_bits(bits)
        is_dense = sizes >= _MIN_DENSE_CARDINALITY
        merged.append(
            _pack_sets(sizes, _find_set_bits(bits[~is_dense]) % SLOTS, bits[is_dense])
        )
    return pa.concat_arrays(merged)
