"""SQL expressions that parse the body of the Config-2 frame in the ``frame`` column.

    flags [1]  time base [3]  NUM_PMU [2]  one block per PMU  DATA_RATE [2]

With P phasors, A analogs and D digital words, a block is:

    station [16]  IDCODE [2]  FORMAT [2]  P, A, D [2 each]  P + A + 16 D names [16 each]
    P + A + D units [4 each]  FNOM [2]  CFGCNT [2]
"""

import struct

from phasorlake.functions import header, wire
from phasorlake.functions.layout import COUNTS, FORMAT_BITS, BlockShape
from phasorlake.functions.wire import Sql

# Channel types, indexed by the first byte of the unit field.
PHASOR_KINDS = ("V", "I")
ANALOG_KINDS = ("PoW", "RMS", "Peak", "Other")

INPUTS_PER_WORD = 16

_FIRST_BLOCK_OFFSET = 20
_BYTES_BEFORE_NAMES = 26
_EMPTY_BLOCK_BYTES = 30
_UNIT_BYTES = 4
_DATA_RATE_OFFSET = "length(frame) - 4"

# Fractional-second ticks per second.
TIME_BASE = wire.read_unsigned("frame", 15, 3)
NUM_PMU = wire.read_unsigned("frame", 18, 2)
# Frames per second, or seconds per frame if negative.
DATA_RATE = wire.signed("frame", _DATA_RATE_OFFSET, 2)


def _read_uint16(offset: Sql) -> Sql:
    return wire.read_unsigned("frame", offset, 2)


def _parse_block_shape(start: Sql) -> BlockShape:
    flags = {
        flag: wire.is_set(_read_uint16(f"{start} + 18"), bit)
        for flag, bit in FORMAT_BITS.items()
    }
    counts = {
        name: _read_uint16(f"{start} + {20 + 2 * index}")
        for index, name in enumerate(COUNTS)
    }
    return BlockShape(**flags, **counts)


def block_bounds() -> Sql:
    """Return each block's offset in the config frame (``config_at``) and data frame (``data_at``).

    An extra final element marks the end of the last block. The array is null unless the blocks
    fill the body exactly.
    """
    last_bound = "element_at(bounds, -1)"
    shape = _parse_block_shape(f"{last_bound}.config_at")
    channel_bytes = f"({shape.phasor_count} + {shape.analog_count}) * {wire.NAME_BYTES + _UNIT_BYTES}"
    digital_bytes = (
        f"{shape.digital_count} * {INPUTS_PER_WORD * wire.NAME_BYTES + _UNIT_BYTES}"
    )
    first_bound = wire.struct(
        config_at=_FIRST_BLOCK_OFFSET, data_at=header.HEADER_BYTES
    )
    next_bound = wire.struct(
        config_at=f"{last_bound}.config_at + {_EMPTY_BLOCK_BYTES} + {channel_bytes} + {digital_bytes}",
        data_at=f"{last_bound}.data_at + {shape.size()}",
    )
    bounds_expr = f"""aggregate(
        array_repeat(0, if({NUM_PMU} * {_EMPTY_BLOCK_BYTES} < length(frame), {NUM_PMU}, NULL)),
        array({first_bound}),
        (bounds, _) -> concat(bounds, array({next_bound})),
        bounds -> if({last_bound}.config_at = {_DATA_RATE_OFFSET}, bounds, NULL))"""
    return wire.let("frame", "frame", bounds_expr)


def has_valid_body_length(frame: bytes) -> bool:
    """Check that a frame's PMU blocks fill its body exactly. Used during the handshake."""
    offset, end = _FIRST_BLOCK_OFFSET, len(frame) - 4
    for _ in range(int.from_bytes(frame[18:20])):
        if offset + _EMPTY_BLOCK_BYTES > end:
            return False
        phasor_count, analog_count, digital_count = struct.unpack_from(
            ">3H", frame, offset + 20
        )
        name_count = phasor_count + analog_count + INPUTS_PER_WORD * digital_count
        unit_count = phasor_count + analog_count + digital_count
        offset += (
            _EMPTY_BLOCK_BYTES + wire.NAME_BYTES * name_count + _UNIT_BYTES * unit_count
        )
    return offset == end


def layout(bounds: Sql) -> Sql:
    """Build the data frame layout from a column of ``block_bounds``.

    Each entry also includes ``config_at``, ``pmu_idcode``, ``nominal_hz`` and ``cfg_count``.
    """
    entry = _parse_block_shape("block.config_at").entry(
        "block.data_at",
        config_at="block.config_at",
        pmu_idcode=_read_uint16("block.config_at + 16"),
        nominal_hz=f"if({wire.is_set(_read_uint16('behind.config_at - 4'), 0)}, 50, 60)",
        cfg_count=_read_uint16("behind.config_at - 2"),
    )
    starts, ends = (
        f"slice({bounds}, {start_index}, array_size({bounds}) - 1)"
        for start_index in (1, 2)
    )
    return wire.let(
        "frame", "frame", f"zip_with({starts}, {ends}, (block, behind) -> {entry})"
    )


def _name(index: Sql) -> Sql:
    return wire.name(
        "frame",
        f"pmu.config_at + {_BYTES_BEFORE_NAMES} + {wire.NAME_BYTES} * ({index})",
    )


def _unit_offset(index: Sql) -> Sql:
    name_count = (
        f"(pmu.phasor_count + pmu.analog_count + {INPUTS_PER_WORD} * pmu.digital_count)"
    )
    units_start = (
        f"pmu.config_at + {_BYTES_BEFORE_NAMES} + {wire.NAME_BYTES} * {name_count}"
    )
    return f"{units_start} + {_UNIT_BYTES} * ({index})"


def _parse_phasor_channels() -> Sql:
    unit_offset = _unit_offset("i")
    channel = wire.struct(
        name=_name("i"),
        kind=wire.code_to_label(
            wire.read_unsigned("frame", unit_offset, 1), PHASOR_KINDS
        ),
        scale=f"if(pmu.phasor_float, 0, {wire.read_unsigned('frame', f'{unit_offset} + 1', 3)})",
    )
    return wire.transform_range("frame", "pmu.phasor_count", "i", channel)


def _parse_analog_channels() -> Sql:
    index = "pmu.phasor_count + i"
    channel = wire.struct(
        name=_name(index),
        kind=wire.code_to_label(
            wire.read_unsigned("frame", _unit_offset(index), 1), ANALOG_KINDS
        ),
        scale=wire.signed("frame", f"{_unit_offset(index)} + 1", 3),
    )
    return wire.transform_range("frame", "pmu.analog_count", "i", channel)


def _parse_digital_channels() -> Sql:
    base_index = "pmu.phasor_count + pmu.analog_count"
    unit_offset = _unit_offset(f"{base_index} + i")
    word = wire.struct(
        names=wire.transform_range(
            "frame",
            INPUTS_PER_WORD,
            "j",
            _name(f"{base_index} + {INPUTS_PER_WORD} * i + j"),
        ),
        normal_mask=_read_uint16(unit_offset),
        valid_mask=_read_uint16(f"{unit_offset} + 2"),
    )
    return wire.transform_range("frame", "pmu.digital_count", "i", word)


# Station and channel metadata for the layout entry bound to ``pmu``. Float phasors are sent
# unscaled, so their scale is 0. The first name of a digital word corresponds to bit 0.
PMU_DETAILS = {
    "station": wire.name("frame", "pmu.config_at"),
    "phasor_channels": _parse_phasor_channels(),
    "analog_channels": _parse_analog_channels(),
    "digital_channels": _parse_digital_channels(),
}
