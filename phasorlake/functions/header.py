"""Header fields and integrity checks common to all frames.

    SYNC [1]  type and version [1]  FRAMESIZE [2]  IDCODE [2]  SOC [4]  FRACSEC [4]  body  CRC [2]

All functions read the ``frame`` column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from phasorlake.functions import clock, wire
from phasorlake.functions.checksum import crc16

SYNC = 0xAA
HEADER_BYTES = 14
CRC_BYTES = 2
MIN_FRAME_BYTES = HEADER_BYTES + CRC_BYTES
MAX_FRAME_BYTES = 0xFFFF

# Frame types, indexed by bits 6-4 of the second byte.
FRAME_TYPES = ("Data", "Header", "Config-1", "Config-2", "Command", "Config-3", "Error")

# SOC is the device time in Unix seconds. FRACSEC holds the time quality, followed by the
# fractional second in units of the configuration's time base.
FIELDS = {
    "frame_size": wire.read_unsigned("frame", 2, 2),
    "idcode": wire.read_unsigned("frame", 4, 2),
    "soc": wire.read_unsigned("frame", 6, 4),
    "time_quality": wire.read_unsigned("frame", 10, 1),
    "fraction": wire.read_unsigned("frame", 11, 3),
}

_TYPE_BYTE = wire.read_unsigned("frame", 1, 1)


def frame_type() -> Column:
    """Return the frame type name."""
    return expr(wire.code_to_label(wire.extract_bits(_TYPE_BYTE, 6, 4), FRAME_TYPES))


def has_type(type_name: str) -> Column:
    """Check the frame's declared type. Only compares bytes, so it works as a cheap pre-filter."""
    type_byte = wire.field("frame", 1, 1)
    type_bits = FRAME_TYPES.index(type_name) << 4
    predicates = (
        f"{type_byte} BETWEEN X'{start:02X}' AND X'{start + 15:02X}'"
        for start in (type_bits, type_bits + 128)
    )
    return expr(" OR ".join(predicates))


def version() -> Column:
    """Return the protocol version."""
    return expr(wire.extract_bits(_TYPE_BYTE, 3, 0))


def fields(*names: str) -> list[Column]:
    """Return the named ``FIELDS`` as columns, or all of them by default."""
    return wire.columns(**{name: FIELDS[name] for name in names or FIELDS})


def body() -> Column:
    """Return the bytes between the header and the CRC."""
    return expr(wire.field("frame", HEADER_BYTES, f"length(frame) - {MIN_FRAME_BYTES}"))


def event_time() -> Column:
    """Return the device timestamp rounded half up to microseconds; null if ``time_base`` is 0."""
    numerator = f"{FIELDS['fraction']} * {2 * clock.SECOND}L + time_base"
    micros = f"if(time_base > 0, ({numerator}) div (2 * time_base), NULL)"
    return expr(f"timestamp_micros({FIELDS['soc']} * {clock.SECOND} + {micros})")


def _build_integrity_checks() -> tuple[Column, Column, Column]:
    return (
        expr(f"{wire.field('frame', 0, 1)} <=> X'{SYNC:02X}'"),
        expr(
            f"length(frame) >= {MIN_FRAME_BYTES} AND length(frame) = {FIELDS['frame_size']}"
        ),
        crc16("frame") == 0,
    )


def is_intact() -> Column:
    """Check that the sync byte, length and CRC are all valid. Never returns null."""
    sync_ok, length_ok, crc_ok = _build_integrity_checks()
    return sync_ok & length_ok & crc_ok


def integrity_error() -> Column:
    """Return the error code of the first failed integrity check, or null if all pass."""
    sync_ok, length_ok, crc_ok = _build_integrity_checks()
    return (
        when(~sync_ok, "bad_sync")
        .when(~length_ok, "bad_length")
        .when(~crc_ok, "bad_crc")
    )
