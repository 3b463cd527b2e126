"""CRC-CCITT frame checksum, for which Spark has no built-in function."""

from binascii import crc_hqx
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

# CRC-CCITT parameters; there is no reflection and no final XOR.
POLYNOMIAL = 0x1021
INITIAL = 0xFFFF

# Period and lookup table of the powers of x modulo the polynomial.
_PERIOD = 32767
_POWERS = np.fromiter(
    accumulate(
        range(_PERIOD + 15),
        lambda power, _: (power << 1 & 0xFFFF) ^ (POLYNOMIAL if power & 0x8000 else 0),
        initial=1,
    ),
    np.uint16,
)


def _crc16(data: pa.Array) -> pa.Array:
    values = data.fill_null(b"").to_numpy(zero_copy_only=False)
    return pa.array(
        np.fromiter(map(crc_hqx, values, repeat(INITIAL)), np.int32, len(values))
    )


def crc16(data: Column | str) -> Column:
    """Compute the CRC of a binary column with an Arrow UDF. Data ending in its own CRC yields 0."""
    return arrow_udf(_crc16, IntegerType())(data)


def check_span_crcs(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Check whether each ``data[start:end]`` ends with a valid CRC, in one pass over ``data``.

    Each false sync byte starts a candidate frame of up to 64 KiB, so checking them separately
    would scan noisy input hundreds of times. CRCs are linear, so a span's CRC is derived from the
    running CRC at both ends, after multiplying the start value by x^n for a span of n bits.
    """
    boundaries, inverse_indices = np.unique(
        np.concatenate([starts, ends]), return_inverse=True
    )
    running_crcs = [crc := 0]
    running_crcs += [
        crc := crc_hqx(data[left:right], crc)
        for left, right in pairwise(boundaries.tolist())
    ]
    start_crcs, end_crcs = np.array(running_crcs, "<u2")[inverse_indices].reshape(2, -1)
    coefficients = np.unpackbits(
        (start_crcs ^ INITIAL).view(np.uint8), bitorder="little"
    ).reshape(-1, 16)
    powers = np.lib.stride_tricks.sliding_window_view(_POWERS, 16)[
        8 * (ends - starts) % _PERIOD
    ]
    return np.bitwise_xor.reduce(coefficients * powers, axis=1) == end_crcs
