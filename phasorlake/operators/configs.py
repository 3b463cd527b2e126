"""Parse device configurations from Config-2 frames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from phasorlake.functions import config, header, wire
from phasorlake.functions.layout import (
    COUNTS,
    FORMAT_BITS,
    transform_pmus,
    build_field_entries,
)
from phasorlake.functions.wire import Sql
from phasorlake.operators.frames import filter_valid_frames_by_type
from phasorlake.schemas import FRAME_KEY, PMU_ROW_KEY

# Settings that a configuration defines for subsequent data frames. Each PMU detail is an array with
# one entry per PMU. They are separate columns, so Spark decodes only those that a query uses.
SETTINGS = {
    "time_base": config.TIME_BASE,
    "data_rate": config.DATA_RATE,
    "expected_size": f"element_at(bounds, -1).data_at + {header.CRC_BYTES}",
    "layout": "layout",
    **{name: transform_pmus(sql) for name, sql in config.PMU_DETAILS.items()},
}


def with_settings(config_frames: DataFrame) -> DataFrame:
    """Add ``SETTINGS`` to Config-2 frames. ``expected_size`` is null for malformed frames."""
    return (
        config_frames.selectExpr("*", f"{config.block_bounds()} AS bounds")
        .selectExpr("*", f"{config.layout('bounds')} AS layout")
        .select(*config_frames.columns, *wire.columns(**SETTINGS))
    )


def parse_valid_configs(config_frames: DataFrame) -> DataFrame:
    """Keep the validated Config-2 frames whose fields fill the body exactly, and add settings."""
    return with_settings(config_frames.filter(f"{config.block_bounds()} IS NOT NULL"))


def configurations(frames: DataFrame) -> DataFrame:
    """Deduplicate and parse valid Config-2 frames, as input for this module's other operators."""
    config_frames = filter_valid_frames_by_type(
        frames.select(*FRAME_KEY, "frame"), "Config-2"
    )
    return parse_valid_configs(config_frames.distinct())


def _explode_with_index(
    df: DataFrame, array_expr: Sql, index_col: str, value_col: str
) -> DataFrame:
    """Explode an array into one row per element, with a 1-based index."""
    # For an inner explode, Spark infers a non-empty filter and pushes it below the projection that
    # defines the array, which would decode everything several times.
    exploded = df.selectExpr(
        "*", f"posexplode_outer({array_expr}) AS ({index_col}, {value_col})"
    )
    return exploded.filter(f"{index_col} IS NOT NULL").withColumn(
        index_col, expr(f"{index_col} + 1")
    )


def explode_pmus(df: DataFrame) -> DataFrame:
    """Explode each configuration or record into one row per PMU.

    Each row has a 1-based ``pmu_index``, the layout entry ``pmu``, and that PMU's details.
    """
    detail_cols = config.PMU_DETAILS.keys() & df.columns
    return _explode_with_index(df, "layout", "pmu_index", "pmu").withColumns(
        {name: expr(f"get({name}, pmu_index - 1)") for name in detail_cols}
    )


def explode_channels(
    pmus: DataFrame, channels: Sql, index_col: str = "channel_index"
) -> DataFrame:
    """Explode each PMU's channel array into ``channel`` rows, with a 1-based ``index_col``."""
    return _explode_with_index(pmus, channels, index_col, "channel")


def decode_configs(configs: DataFrame) -> DataFrame:
    """Decode each configuration into a nested row with header, time base, data rate and PMUs."""
    layout_fields = ("pmu_idcode", *FORMAT_BITS, "nominal_hz", "cfg_count")
    pmu = wire.struct(
        station=config.PMU_DETAILS["station"],
        **{name: f"pmu.{name}" for name in layout_fields},
        phasors=config.PMU_DETAILS["phasor_channels"],
        analogs=config.PMU_DETAILS["analog_channels"],
        digitals=config.PMU_DETAILS["digital_channels"],
    )
    return configs.select(
        *FRAME_KEY,
        *header.fields(),
        "time_base",
        *wire.columns(
            num_pmu=config.NUM_PMU, data_rate="data_rate", pmus=transform_pmus(pmu)
        ),
    )


def config_pmus(configs: DataFrame) -> DataFrame:
    """Return each PMU's configured station, formats, channel counts and nominal frequency."""
    layout_fields = ("pmu_idcode", *FORMAT_BITS, *COUNTS, "nominal_hz", "cfg_count")
    return explode_pmus(configs).select(
        *PMU_ROW_KEY, "station", *(f"pmu.{name}" for name in layout_fields)
    )


def _scaled_channels(configs: DataFrame, channels_col: str) -> DataFrame:
    return explode_channels(explode_pmus(configs), channels_col).selectExpr(
        *PMU_ROW_KEY,
        "channel_index",
        "channel.name AS channel_name",
        "channel.kind",
        "channel.scale",
    )


def config_phasor_channels(configs: DataFrame) -> DataFrame:
    """Return each configured phasor channel with its name, kind (``V`` or ``I``) and scale."""
    return _scaled_channels(configs, "phasor_channels")


def config_analog_channels(configs: DataFrame) -> DataFrame:
    """Return each configured analog channel's name, measurement type and user-defined scale."""
    return _scaled_channels(configs, "analog_channels")


def config_digital_channels(configs: DataFrame) -> DataFrame:
    """Return each configured digital input (16 per word) with its normal state and validity."""
    words = explode_channels(explode_pmus(configs), "digital_channels", "word_index")
    return words.selectExpr(
        *PMU_ROW_KEY,
        "word_index",
        "posexplode(channel.names) AS (bit_index, channel_name)",
        f"{wire.is_set('channel.normal_mask', 'bit_index')} AS normal_state",
        f"{wire.is_set('channel.valid_mask', 'bit_index')} AS is_valid",
    )


def _format_pair(first: Sql, second: Sql) -> Sql:
    return f"concat('(', {first}, ',', {second}, ')')"


def _pairs(channels: Sql, first: Sql, second: Sql) -> Sql:
    return (
        f"array_join(transform({channels}, c -> {_format_pair(first, second)}), ', ')"
    )


def _format_fields(fields: dict[str, Sql], per_pmu: bool = False) -> Sql:
    string_exprs = {key: f"string({sql})" for key, sql in fields.items()}
    return build_field_entries("field_value", string_exprs, per_pmu)


def config_report(configs: DataFrame, signed: bool = True) -> DataFrame:
    """Format each configuration as human-readable key-value rows, numbered in wire order.

    Keys are the standard's field names, prefixed with the PMU index for PMU fields (``2-STN``).
    With ``signed=False``, analog scales and the data rate are unsigned, as in legacy clients.
    """
    details = config.PMU_DETAILS
    header_fields = header.FIELDS
    phasors = details["phasor_channels"]
    analogs = details["analog_channels"]
    leading_fields = {
        "FRAMESIZE": header_fields["frame_size"],
        "IDCODE": header_fields["idcode"],
        "SOC": header_fields["soc"],
        "FRACSEC": _format_pair(
            header_fields["time_quality"], header_fields["fraction"]
        ),
        "TIME_BASE": "time_base",
        "NUM_PMU": config.NUM_PMU,
    }
    pmu_fields = {
        "STN": details["station"],
        "IDCODE": "pmu.pmu_idcode",
        "FORMAT": "concat_ws(', ', {})".format(
            ", ".join(f"string(pmu.{f})" for f in FORMAT_BITS)
        ),
        "PHNMR": "pmu.phasor_count",
        "ANNMR": "pmu.analog_count",
        "DGNMR": "pmu.digital_count",
        "CHNAM": f"array_join(concat({phasors}, {analogs}).name, ', ')",
        "PHUNIT": _pairs(phasors, "c.kind", "c.scale"),
        "ANUNIT": _pairs(
            analogs,
            "c.kind",
            "c.scale" if signed else wire.extract_bits("c.scale", 23, 0),
        ),
        "DIGUNIT": _pairs(details["digital_channels"], "c.normal_mask", "c.valid_mask"),
        "FNOM": "concat(pmu.nominal_hz, ' Hz.')",
        "CFGCNT": "pmu.cfg_count",
    }
    trailing_fields = {
        "DATA_RATE": "data_rate" if signed else wire.extract_bits("data_rate", 15, 0)
    }
    entries = f"concat({_format_fields(leading_fields)}, {_format_fields(pmu_fields, per_pmu=True)}, {_format_fields(trailing_fields)})"
    return configs.selectExpr(
        *FRAME_KEY, f"posexplode({entries}) AS (place, entry)"
    ).selectExpr(*FRAME_KEY, "place + 1 AS field_position", "entry.*")
