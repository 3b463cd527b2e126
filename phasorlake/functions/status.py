"""Bit fields of a PMU's STAT word. All functions read the ``stat`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from phasorlake.functions import wire

# Highest and lowest bit of each field. Single-bit fields are booleans.
STAT_FIELDS = {
    "data_error": (15, 14),
    "sync_lost": (13, 13),
    "sorted_by_arrival": (12, 12),
    "triggered": (11, 11),
    "config_change_pending": (10, 10),
    "data_modified": (9, 9),
    "pmu_time_quality": (8, 6),
    "unlocked_time": (5, 4),
    "trigger_reason": (3, 0),
}


def get_stat_field(name: str) -> Column:
    """Extract one of the ``STAT_FIELDS`` by name."""
    high, low = STAT_FIELDS[name]
    return expr(
        wire.is_set("stat", low)
        if high == low
        else wire.extract_bits("stat", high, low)
    )


def has_error() -> Column:
    """Check whether the device reports a data error, meaning its values must not be used."""
    return get_stat_field("data_error") != 0


def is_trusted() -> Column:
    """Check that the device reports neither an error nor a loss of time synchronization."""
    return expr(f"{wire.extract_bits('stat', 15, 13)} = 0")
