"""UTC time arithmetic in integer microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

RESOLUTIONS = {"second": SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY}


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating towards zero; ``/`` would cast to double."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def period_number(timestamp: Column | str, period_us: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), period_us)


def period_offset_us(timestamp: Column | str, period_us: int) -> Column:
    """Return the microseconds since the start of the period containing ``timestamp``."""
    return pmod(unix_micros(timestamp), lit(period_us))


def period_start(timestamp: Column | str, period_us: int) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return timestamp_micros(
        unix_micros(timestamp) - period_offset_us(timestamp, period_us)
    )


def explode_periods(timestamp: Column | str, resolutions: list[str]) -> Column:
    """Generate one row of ``resolution`` and ``period_start`` for each given resolution."""
    periods = [
        struct(
            lit(name).alias("resolution"),
            period_start(timestamp, RESOLUTIONS[name]).alias("period_start"),
        )
        for name in resolutions
    ]
    return inline(array(*periods))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def elapsed_us(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def add_microseconds(timestamp: Column | str, delta_us: Column | int) -> Column:
    """Add a signed number of microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + delta_us)
