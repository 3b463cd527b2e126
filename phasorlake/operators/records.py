"""Decoders that return one row per data frame from the output of ``binding.bind_records``."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from phasorlake.functions import header, units, wire
from phasorlake.functions.blocks import parse_data_blocks
from phasorlake.functions.layout import BlockShape, DataBlock, build_field_entries
from phasorlake.functions.wire import Sql
from phasorlake.operators.frames import filter_valid_frames_by_type
from phasorlake.schemas import FRAME_KEY

# Record keys are the standard's field names. PMU fields are prefixed with the PMU index: "2-FREQ".
HEADER_KEYS = {
    "FRAMESIZE": header.FIELDS["frame_size"],
    "IDCODE": header.FIELDS["idcode"],
    "SOC": header.FIELDS["soc"],
    "FRACSEC": f"array({header.FIELDS['time_quality']}, {header.FIELDS['fraction']})",
}
PMU_KEYS = {
    "STAT": DataBlock.stat,
    "PHASORS": DataBlock.phasor_numbers,
    "FREQ": DataBlock.freq,
    "DFREQ": DataBlock.dfreq,
    "ANALOG": DataBlock.analogs,
    "DIGITAL": DataBlock.digitals,
}
_LIST_KEYS = {"FRACSEC", "PHASORS", "ANALOG", "DIGITAL"}


def get_pmu_block(pmu_index: int) -> DataBlock:
    """Return the block at 1-based ``pmu_index``. Its values are null in frames with fewer PMUs."""
    if pmu_index < 1:
        raise ValueError(f"PMUs are counted from 1, not from {pmu_index}")
    return DataBlock(f"get(layout, {pmu_index - 1})")


def bind_fixed_layout(
    frames: DataFrame, shape: BlockShape = BlockShape(), pmu_count: int = 1
) -> DataFrame:
    """Bind every valid data frame to a fixed layout, for devices that send no configuration.

    ``outcome`` is ``record``, or ``bad_layout`` on a length mismatch. No shuffle is required.
    """
    outcome = (
        f"if(length(frame) = {shape.frame_size(pmu_count)}, 'record', 'bad_layout')"
    )
    return filter_valid_frames_by_type(frames, "Data").select(
        "*",
        *wire.columns(
            outcome=outcome, config_seq="bigint(NULL)", layout=shape.layout(pmu_count)
        ),
    )


def decode_data(records: DataFrame, signed: bool = True) -> DataFrame:
    """Decode each record's header fields, with the raw values of its PMUs nested in ``pmus``."""
    pmus = parse_data_blocks(signed).alias("pmus")
    return records.select(*FRAME_KEY, "config_seq", *header.fields(), pmus)


def frequency_series(records: DataFrame, pmu_index: int = 1) -> DataFrame:
    """Return one PMU's frequency in hertz for each record, without decoding other fields."""
    freq_cols = wire.columns(freq_hz=units.freq_hz(get_pmu_block(pmu_index)))
    return records.filter(size("layout") >= pmu_index).select(
        *FRAME_KEY, "event_time", *freq_cols
    )


def _resolve_field(key: str) -> tuple[str, Sql]:
    if key in HEADER_KEYS:
        return key.lower(), HEADER_KEYS[key]
    match = re.fullmatch(rf"(\d+)-({'|'.join(PMU_KEYS)})", key)
    if match is None:
        valid_keys = [*HEADER_KEYS, *(f"<n>-{name}" for name in PMU_KEYS)]
        raise ValueError(f"unknown field {key!r}; records have {', '.join(valid_keys)}")
    pmu_index, name = int(match[1]), match[2]
    return f"pmu{pmu_index}_{name.lower()}", PMU_KEYS[name](get_pmu_block(pmu_index))


def select_fields(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select one column of raw values per key: ``SOC`` as ``soc``, ``2-FREQ`` as ``pmu2_freq``.

    Only the requested fields are decoded. Fields of a PMU that is absent from the frame are null.
    """
    return records.select(*FRAME_KEY, *wire.columns(**dict(map(_resolve_field, keys))))


def _build_map_entries(fields: dict[str, Sql], per_pmu: bool = False) -> Sql:
    array_exprs = {
        key: sql if key in _LIST_KEYS else f"array({sql})"
        for key, sql in fields.items()
    }
    double_array_exprs = {
        key: f"cast({sql} AS array<double>)" for key, sql in array_exprs.items()
    }
    return build_field_entries("field_values", double_array_exprs, per_pmu)


def to_key_value_records(records: DataFrame) -> DataFrame:
    """Convert each record to ``fields``, an array of keys and their raw values in wire order.

    Use ``map_from_entries(fields)`` to get a map, or ``inline(fields)`` to get rows.
    """
    pmu_fields = {
        key: read_field(DataBlock(in_lambda=True))
        for key, read_field in PMU_KEYS.items()
    }
    fields = f"concat({_build_map_entries(HEADER_KEYS)}, {_build_map_entries(pmu_fields, per_pmu=True)})"
    return records.select(*FRAME_KEY, *wire.columns(fields=fields))
