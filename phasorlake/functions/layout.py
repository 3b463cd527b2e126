"""Byte layout of the PMU blocks in a data frame, and SQL expressions that decode them.

A data frame includes neither counts nor formats, so decoding it requires a *layout*: an array
with one struct per PMU containing its format flags, channel counts and field offsets. Each PMU
block is:

    STAT [2]  phasors  FREQ  DFREQ  analogs  digital words [2 each]
"""

from dataclasses import dataclass

from phasorlake.functions import header, wire
from phasorlake.functions.wire import Sql

# Bit positions in a PMU's FORMAT word.
FORMAT_BITS = {"freq_float": 3, "analog_float": 2, "phasor_float": 1, "polar": 0}
COUNTS = ("phasor_count", "analog_count", "digital_count")


def transform_pmus(element: Sql) -> Sql:
    """Map ``element`` over the ``layout`` column, binding each entry to ``pmu`` at index ``n``."""
    return wire.let("frame", "frame", f"transform(layout, (pmu, n) -> {element})")


def build_field_entries(
    value_name: str, fields: dict[str, Sql], per_pmu: bool = False
) -> Sql:
    """Build ``field_key``/value structs. Per-PMU keys have a 1-based prefix, as in ``2-FREQ``."""
    prefix = "concat(n + 1, '-')" if per_pmu else "''"
    entries = ", ".join(
        wire.struct(field_key=f"concat({prefix}, '{key}')", **{value_name: sql})
        for key, sql in fields.items()
    )
    return (
        f"flatten({transform_pmus(f'array({entries})')})"
        if per_pmu
        else f"array({entries})"
    )


@dataclass(frozen=True)
class BlockShape:
    """The numeric formats and channel counts of one PMU, as constants or SQL expressions.

    The defaults describe the most common device, which sends 50-byte data frames.
    """

    freq_float: Sql | bool = True
    analog_float: Sql | bool = True
    phasor_float: Sql | bool = True
    polar: Sql | bool = False
    phasor_count: Sql | int = 3
    analog_count: Sql | int = 0
    digital_count: Sql | int = 0

    def _before_freq(self) -> Sql:
        return f"2 + 2 * {self.phasor_count} * {wire.width(self.phasor_float)}"

    def size(self) -> Sql:
        """Return the size in bytes of the PMU's block in a data frame."""
        return (
            f"({self._before_freq()} + 2 * {wire.width(self.freq_float)}"
            f" + {self.analog_count} * {wire.width(self.analog_float)} + 2 * {self.digital_count})"
        )

    def entry(self, data_offset: Sql, **extra_fields: Sql) -> Sql:
        """Build the layout struct for a PMU block starting at ``data_offset``."""
        freq_offset = f"{data_offset} + {self._before_freq()}"
        return wire.struct(
            **vars(self), data_at=data_offset, freq_at=freq_offset, **extra_fields
        )

    def layout(self, pmu_count: int) -> Sql:
        """Build the layout for ``pmu_count`` PMUs of this shape; Spark constant-folds it."""
        starts = [
            f"{header.HEADER_BYTES} + {i} * {self.size()}"
            for i in range(max(pmu_count, 1))
        ]
        return f"slice(array({', '.join(map(self.entry, starts))}), 1, {pmu_count})"

    def frame_size(self, pmu_count: int) -> Sql:
        """Return the size in bytes of a frame with ``pmu_count`` PMUs of this shape."""
        return f"({header.MIN_FRAME_BYTES} + {pmu_count} * {self.size()})"


@dataclass(frozen=True)
class DataBlock:
    """Reads one PMU's raw values from the ``frame`` column, using its layout entry ``pmu``.

    Floats are returned as sent. Integers are signed, except STAT, digital words and polar
    magnitudes; with ``signed=False`` all are unsigned. Scalar reads use codegen. Arrays are built
    by lambdas, which Spark interprets; set ``in_lambda`` if the block itself is read inside one.
    """

    pmu: Sql = "pmu"
    signed: bool = True
    in_lambda: bool = False

    def stat(self) -> Sql:
        """Read the status word."""
        return wire.read_unsigned("frame", f"{self.pmu}.data_at", 2)

    def phasor(self, index: Sql) -> dict[str, Sql]:
        """Read a phasor's ``a`` and ``b`` components: real and imaginary, or magnitude and angle."""
        start = f"{self.pmu}.data_at + 2"
        first_signed = f"NOT {self.pmu}.polar"
        return {
            "a": self._number(start, f"2 * ({index})", "phasor_float", first_signed),
            "b": self._number(start, f"2 * ({index}) + 1", "phasor_float"),
        }

    def phasor_numbers(self) -> Sql:
        """Read both components of every phasor into a flat array, in wire order."""
        count = f"2 * {self.pmu}.phasor_count"
        is_signed = f"NOT {self.pmu}.polar OR i % 2 = 1"
        return self._numbers(
            f"{self.pmu}.data_at + 2", count, "phasor_float", is_signed
        )

    def phasors(self) -> Sql:
        """Read all phasors as structs of ``a`` and ``b``."""
        pair = wire.struct(a="flat[2 * i]", b="flat[2 * i + 1]")
        pairs = wire.transform_range("flat", f"{self.pmu}.phasor_count", "i", pair)
        return wire.let("flat", self.phasor_numbers(), pairs)

    def freq(self) -> Sql:
        """Read FREQ: Hz in float format, or deviation from nominal in mHz in integer format."""
        return self._number(f"{self.pmu}.freq_at", 0, "freq_float")

    def dfreq(self) -> Sql:
        """Read DFREQ: Hz/s in float format, or units of 0.01 Hz/s in integer format."""
        return self._number(f"{self.pmu}.freq_at", 1, "freq_float")

    def analog(self, index: Sql) -> Sql:
        """Read the analog value at ``index``."""
        return self._number(self._analogs_at(), index, "analog_float")

    def analogs(self) -> Sql:
        """Read all analog values."""
        return self._numbers(
            self._analogs_at(), f"{self.pmu}.analog_count", "analog_float"
        )

    def digital(self, index: Sql) -> Sql:
        """Read the 16-bit digital input word at ``index``."""
        start = self._offset(
            self._analogs_at(), f"{self.pmu}.analog_count", "analog_float"
        )
        return wire.read_unsigned("frame", f"{start} + 2 * ({index})", 2)

    def digitals(self) -> Sql:
        """Read all digital words."""
        return wire.transform_range(
            "frame", f"{self.pmu}.digital_count", "i", self.digital("i")
        )

    def values(self) -> dict[str, Sql]:
        """Return expressions for all fields in the block, keyed by column name."""
        return {
            "stat": self.stat(),
            "phasors": self.phasors(),
            "freq": self.freq(),
            "dfreq": self.dfreq(),
            "analogs": self.analogs(),
            "digitals": self.digitals(),
        }

    def _offset(self, start: Sql, index: Sql | int, flag: str) -> Sql:
        return (
            f"{start} + ({index}) * {wire.width(f'{self.pmu}.{flag}')}"
            if index
            else start
        )

    def _analogs_at(self) -> Sql:
        return self._offset(f"{self.pmu}.freq_at", 2, "freq_float")

    def _numbers(
        self, start: Sql, count: Sql | int, flag: str, is_signed: Sql | bool = True
    ) -> Sql:
        return wire.numbers(
            "frame", start, count, f"{self.pmu}.{flag}", self.signed and is_signed
        )

    def _number(
        self, start: Sql, index: Sql | int, flag: str, is_signed: Sql | bool = True
    ) -> Sql:
        offset = self._offset(start, index, flag)
        if self.in_lambda:
            return f"{self._numbers(offset, 1, flag, is_signed)}[0]"
        return wire.number(
            "frame", offset, f"{self.pmu}.{flag}", self.signed and is_signed
        )
