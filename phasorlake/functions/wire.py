"""SQL expressions that read and write big-endian fields of a binary column.

Offsets are zero-based. Reading past the end returns null instead of raising an error, because
Spark may evaluate the read before the filter that removes corrupt frames.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lpad, unhex, when

Sql = str

NAME_BYTES = 16
_PADDING_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def columns(**expressions: Sql) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [expr(f"{sql} AS `{alias}`") for alias, sql in expressions.items()]


def struct(**fields: Sql | int) -> Sql:
    """Build a struct with the given fields."""
    return "named_struct({})".format(
        ", ".join(f"'{key}', {sql}" for key, sql in fields.items())
    )


def let(variable: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``variable`` within ``body``.

    Inside a lambda, Spark does no subexpression elimination and copies a binary column on every
    reference. With many PMUs the copies would cost more than decoding, so frames are bound this way.
    """
    return f"transform(array({value}), {variable} -> {body})[0]"


def transform_range(data: str, count: Sql | int, index: str, element: Sql) -> Sql:
    """Evaluate ``element`` for ``index`` from 0 to ``count - 1``, binding ``data`` as in ``let``."""
    return f"transform(array_repeat({data}, {count}), ({data}, {index}) -> {element})"


def field(data: Sql, offset: Sql | int, size: Sql | int) -> Sql:
    """Read ``size`` bytes at ``offset``."""
    return f"substring({data}, {offset} + 1, {size})"


def read_unsigned(data: Sql, offset: Sql | int, size: Sql | int) -> Sql:
    """Read an unsigned integer: int if ``size`` is a constant under four bytes, else bigint."""
    sql_type = "int" if isinstance(size, int) and size < 4 else "bigint"
    return f"{sql_type}(conv(hex({field(data, offset, size)}), 16, 10))"


def sign_extend(value: Sql, size: int) -> Sql:
    """Reinterpret an unsigned value of ``size`` bytes as two's complement."""
    sign_bit = 1 << (8 * size - 1)
    return f"(({value} ^ {sign_bit}) - {sign_bit})"


def signed(data: Sql, offset: Sql | int, size: int) -> Sql:
    """Read a two's complement integer."""
    return sign_extend(read_unsigned(data, offset, size), size)


def extract_bits(value: Sql, high: int, low: int) -> Sql:
    """Extract bits ``high`` through ``low`` as an integer; bit 0 is the least significant."""
    shifted = f"shiftright({value}, {low})" if low else value
    return f"({shifted} & {(1 << (high - low + 1)) - 1})"


def is_set(value: Sql | int, position: Sql | int) -> Sql:
    """Check whether the bit at ``position`` is set."""
    return f"boolean(bit_get({value}, {position}))"


def _decode_float32(raw_bits: Sql, unless: Sql = "") -> Sql:
    """Decode an IEEE 754 float32 to a double, preserving subnormals, -0.0, infinities and NaN.

    ``raw_bits`` is referenced twice outside any branch, so subexpression elimination makes the
    generated code read its bytes only once.
    """
    abs_bits = f"({raw_bits} & {0x7FFFFFFF}L)"
    # Reducing the exponent field to at most 1 leaves the significand, including the implicit
    # leading 1 unless it is subnormal. The maximum exponent overflows a float to infinity.
    exponent = f"greatest(shiftright({abs_bits}, 23) - 1L, 0L)"
    magnitude = (
        f"float(({abs_bits} - shiftleft({exponent}, 23)) * pow(2d, {exponent} - 149d))"
    )
    return f"""(if({raw_bits} < {1 << 31}L, 1d, -1d)
        * CASE WHEN {abs_bits} > {0x7F800000}L THEN double('nan') {unless} ELSE {magnitude} END)"""


def _decode_int16(raw_bits: Sql, is_signed: Sql | bool) -> Sql:
    return f"double(if({is_signed}, {sign_extend(raw_bits, 2)}, {raw_bits}))"


def width(is_float: Sql | bool) -> Sql:
    """Return the byte width of a numeric field: 4 for float32, 2 for a 16-bit integer."""
    return f"if({is_float}, 4, 2)"


def number(
    data: Sql, offset: Sql | int, is_float: Sql | bool, is_signed: Sql | bool = True
) -> Sql:
    """Read the number at ``offset`` as a double. Inside a lambda, ``numbers`` is faster."""
    raw_bits = read_unsigned(data, offset, width(is_float))
    return _decode_float32(
        raw_bits,
        unless=f"WHEN NOT {is_float} THEN {_decode_int16(raw_bits, is_signed)}",
    )


def numbers(
    data: str, offset: Sql, count: Sql | int, is_float: Sql, is_signed: Sql | bool
) -> Sql:
    """Read consecutive numbers into an array; ``is_signed`` may reference their index ``i``."""
    float_bits = transform_range(
        data, count, "i", read_unsigned(data, f"4 * i + {offset}", 4)
    )
    int16_values = transform_range(
        data,
        count,
        "i",
        _decode_int16(read_unsigned(data, f"2 * i + {offset}", 2), is_signed),
    )
    return f"if({is_float}, transform({float_bits}, p -> {_decode_float32('p')}), {int16_values})"


def name(data: Sql, offset: Sql | int) -> Sql:
    """Read a 16-byte ISO-8859-1 name, trimming surrounding spaces and control characters."""
    text = f"decode({field(data, offset, NAME_BYTES)}, 'ISO-8859-1')"
    return f"regexp_replace({text}, r'{_PADDING_PATTERN}', '')"


def code_to_label(code: Sql, labels: Sequence[str]) -> Sql:
    """Look up the label at index ``code``; codes past the end map to the last label."""
    literals = ", ".join(f"'{label}'" for label in labels)
    return f"array({literals})[least({code}, {len(labels) - 1})]"


def pack_unsigned(value: Column, size: int) -> Column:
    """Encode an unsigned value as ``size`` bytes, or return null if it is out of range."""
    in_range = value.between(0, (1 << 8 * size) - 1)
    return when(in_range, unhex(lpad(F.hex(value), 2 * size, "0")))
