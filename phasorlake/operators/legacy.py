"""Legacy client frame encoding and decoding, for consumers that depend on it.

It deviates from the standard in these ways: all integers are unsigned, the time quality is the last
byte of FRACSEC, types are matched on both sync bytes, and two status labels are inverted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, shiftleft

from phasorlake.functions import clock, status, wire
from phasorlake.functions.layout import DataBlock
from phasorlake.operators.commands import DEFAULT_IDCODE, command_frame
from phasorlake.operators.configs import explode_pmus
from phasorlake.schemas import PMU_ROW_KEY

# Type labels, keyed by the first two bytes of a frame.
TYPE_LABELS = {
    "AA01": "Data",
    "AA11": "Header",
    "AA21": "Config-1",
    "AA31": "Config-2",
    "AA52": "Config-3",
    "AA27": "Command",
}

# Status labels, indexed by STAT field value and spelled exactly as consumers expect them.
STATUS_TEXTS = {
    "error_text": (
        "data_error",
        [
            "Good Measurement",
            "PMU error. No information about data",
            "PMU in test mode (do not use values) or",
            "PMU error (do not use values)",
        ],
    ),
    "sync_text": ("sync_lost", ["in sync with UTC", "Not in sync with UTC"]),
    "sorting_text": (
        "sorted_by_arrival",
        ["Data Sorting by timestamp", "Data Sorting by arival"],
    ),
    "trigger_text": ("triggered", ["Trigger detected", "No trigger"]),
    "change_text": (
        "config_change_pending",
        ["Config change effected", "1 min. to config change"],
    ),
    "modified_text": ("data_modified", ["Data Modified", "Data not modified"]),
}

# The time quality byte of every command.
COMMAND_TIME_QUALITY = 0x27


def with_legacy_type(frames: DataFrame) -> DataFrame:
    """Add ``legacy_type``, which is ``Error`` for unrecognized sync bytes."""
    cases = " ".join(
        f"WHEN X'{sync}' THEN '{label}'" for sync, label in TYPE_LABELS.items()
    )
    return frames.withColumn(
        "legacy_type",
        expr(f"CASE {wire.field('frame', 0, 2)} {cases} ELSE 'Error' END"),
    )


def with_legacy_time(frames: DataFrame) -> DataFrame:
    """Split FRACSEC in legacy order: a signed ``legacy_fraction``, then ``legacy_quality``."""
    return frames.select(
        "*",
        *wire.columns(
            legacy_quality=wire.read_unsigned("frame", 13, 1),
            legacy_fraction=wire.signed("frame", 10, 3),
        ),
    )


def with_legacy_frame(commands: DataFrame) -> DataFrame:
    """Add ``legacy_frame``, encoded with the default IDCODE and a millisecond timestamp."""
    millis = clock.trunc_div(
        clock.period_offset_us("issued_at", clock.SECOND), clock.MILLISECOND
    )
    fracsec = shiftleft(millis, 8) + COMMAND_TIME_QUALITY
    return commands.withColumn(
        "legacy_frame", command_frame(lit(DEFAULT_IDCODE), fracsec)
    )


def to_legacy_records(records: DataFrame) -> DataFrame:
    """Return each PMU's raw values in wire order, with unsigned integers and status labels."""
    block = DataBlock(signed=False)
    frequency_values = f"array({block.freq()}, {block.dfreq()})"
    raw_values = (
        f"concat({block.phasor_numbers()}, {frequency_values}, {block.analogs()})"
    )
    status_exprs = {
        column: wire.code_to_label(
            wire.extract_bits("stat", *status.STAT_FIELDS[field]), labels
        )
        for column, (field, labels) in STATUS_TEXTS.items()
    }
    decoded = explode_pmus(records).select(
        *PMU_ROW_KEY, *wire.columns(raw_values=raw_values, stat=block.stat())
    )
    return decoded.select(*PMU_ROW_KEY, "raw_values", *wire.columns(**status_exprs))
