"""Vectorized decoding of all PMU values in a data frame, using NumPy on Arrow batches.

Use the expressions in ``layout`` to read a few fields. Decoding whole frames that way needs nested
lambdas, which Spark interprets per value; this module does one indexed read per field and batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, struct

from phasorlake.functions.layout import COUNTS, FORMAT_BITS

_LAYOUT_FIELDS = (*FORMAT_BITS, *COUNTS, "data_at", "freq_at")
_BLOCKS_SCHEMA = """array<struct<stat: int, phasors: array<struct<a: double, b: double>>, freq: double,
    dfreq: double, analogs: array<double>, digitals: array<int>>>"""
# Approximate input bytes to decode at a time, since decoded values use far more memory.
_BATCH_BYTES = 1 << 20


def _get_byte_width(is_float: np.ndarray) -> np.ndarray:
    return np.where(is_float, 4, 2)


def _to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def _expand_offsets(
    starts: np.ndarray, counts: np.ndarray, stride: np.ndarray | int
) -> np.ndarray:
    """Return the offsets of ``counts`` items from each start offset, ``stride`` bytes apart."""
    indices = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(starts, counts) + indices * np.broadcast_to(
        stride, counts.shape
    ).repeat(counts)


def _decode(frames: pa.Array, layouts: pa.Array, signed: bool) -> pa.Array:
    _, offsets_buffer, data = (frames := frames.cast(pa.large_binary())).buffers()
    frame_starts = np.frombuffer(offsets_buffer, np.int64)[
        frames.offset : frames.offset + len(frames)
    ]
    # Overlapping uint32 view at every byte offset. The trailing CRC keeps the last read in bounds.
    uint32_view = np.ndarray(max(data.size - 3, 0), ">u4", data, strides=1)

    def read_uint16(offsets: np.ndarray) -> np.ndarray:
        return (uint32_view[offsets] >> 16).astype(np.int32)

    def read_numbers(
        offsets: np.ndarray, is_float: np.ndarray, is_signed: np.ndarray | bool
    ) -> np.ndarray:
        raw_bits = uint32_view[offsets]
        integers = np.where(
            is_signed & signed, (raw_bits >> 16).astype(np.int16), raw_bits >> 16
        )
        with np.errstate(invalid="ignore"):
            return np.where(is_float, raw_bits.view(">f4").astype(np.float64), integers)

    pmu = {
        name: layouts.field(name).flatten().to_numpy(False) for name in _LAYOUT_FIELDS
    }
    pmu_counts = layouts.field("data_at").value_lengths().fill_null(0).to_numpy()
    stat_offsets, freq_offsets = (
        frame_starts.repeat(pmu_counts) + pmu[name] for name in ("data_at", "freq_at")
    )
    freq_width = _get_byte_width(pmu["freq_float"])
    analog_width = _get_byte_width(pmu["analog_float"])
    phasor_count, analog_count, digital_count = (pmu[name] for name in COUNTS)
    analog_starts = freq_offsets + 2 * freq_width

    offsets = _expand_offsets(
        stat_offsets + 2, phasor_count, 2 * _get_byte_width(pmu["phasor_float"])
    )
    is_float, is_polar = (
        pmu[name].repeat(phasor_count) for name in ("phasor_float", "polar")
    )
    components = read_numbers(offsets, is_float, ~is_polar), read_numbers(
        offsets + _get_byte_width(is_float), is_float, True
    )
    offsets = _expand_offsets(analog_starts, analog_count, analog_width)
    analogs = read_numbers(offsets, pmu["analog_float"].repeat(analog_count), True)
    digitals = read_uint16(
        _expand_offsets(analog_starts + analog_count * analog_width, digital_count, 2)
    )
    blocks = {
        "stat": read_uint16(stat_offsets),
        "phasors": _to_list_array(
            pa.StructArray.from_arrays(components, ["a", "b"]), phasor_count
        ),
        "freq": read_numbers(freq_offsets, pmu["freq_float"], True),
        "dfreq": read_numbers(freq_offsets + freq_width, pmu["freq_float"], True),
        "analogs": _to_list_array(analogs, analog_count),
        "digitals": _to_list_array(digitals, digital_count),
    }
    return _to_list_array(
        pa.StructArray.from_arrays(list(blocks.values()), list(blocks)), pmu_counts
    )


def parse_data_blocks(signed: bool = True) -> Column:
    """Decode the raw values of each PMU, matching the output of ``layout.DataBlock``.

    The ``frame`` column must have the length required by its ``layout``; all records satisfy this.
    """

    def decode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for frames, layouts in batches:
            slice_size = max(len(frames) * _BATCH_BYTES // max(frames.nbytes, 1), 1)
            for start in range(0, len(frames), slice_size):
                yield _decode(
                    frames.slice(start, slice_size),
                    layouts.slice(start, slice_size),
                    signed,
                )

    layouts = struct(*(col("layout")[name].alias(name) for name in _LAYOUT_FIELDS))
    return arrow_udf(decode_batches, _BLOCKS_SCHEMA)("frame", layouts)
