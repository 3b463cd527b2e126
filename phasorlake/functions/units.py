"""SQL expressions that convert a PMU's raw values to hertz, volts, amperes and radians."""

from phasorlake.functions.layout import DataBlock
from phasorlake.functions.wire import Sql

# Divisors that convert integer fields to engineering units. Floats are sent in engineering units.
_FREQ_STEPS = 1_000
_ROCOF_STEPS = 100
_ANGLE_STEPS = 10_000
_SCALE_STEPS = 100_000


def freq_hz(block: DataBlock) -> Sql:
    """Return the frequency in Hz. An integer FREQ encodes the deviation from nominal."""
    is_float = f"{block.pmu}.freq_float"
    # Subtracting zero preserves a negative zero float; adding zero would not.
    divisor = f"if({is_float}, 1, {_FREQ_STEPS})"
    offset = f"if({is_float}, 0, -{block.pmu}.nominal_hz)"
    return f"({block.freq()} / {divisor} - {offset})"


def rocof_hz_s(block: DataBlock) -> Sql:
    """Return the rate of change of frequency (ROCOF) in Hz/s."""
    return f"({block.dfreq()} / if({block.pmu}.freq_float, 1, {_ROCOF_STEPS}))"


def decode_phasor(block: DataBlock, a: Sql, b: Sql, scale: Sql) -> dict[str, Sql]:
    """Compute ``re``, ``im``, ``magnitude`` and ``angle_rad`` from a phasor's raw components.

    The transmitted form (polar or rectangular) is preserved and the other is derived from it.
    Negative zero is treated as zero. All four are null unless both components are finite.
    """
    is_float = f"{block.pmu}.phasor_float"
    is_polar = f"{block.pmu}.polar"
    scaled_a, scaled_b = (
        f"if({is_float}, {raw}, {raw} * {scale} / {_SCALE_STEPS})" for raw in (a, b)
    )
    angle = f"if({is_float}, {b}, {b} / {_ANGLE_STEPS})"
    components = {
        "re": f"if({is_polar}, {scaled_a} * cos({angle}), {scaled_a})",
        "im": f"if({is_polar}, {scaled_a} * sin({angle}), {scaled_b})",
        "magnitude": f"if({is_polar}, {scaled_a}, hypot({scaled_a}, {scaled_b}))",
        "angle_rad": f"if({is_polar}, {angle}, atan2({scaled_b} + 0d, {scaled_a} + 0d))",
    }
    is_finite = f"abs({a}) + abs({b}) < double('inf')"
    return {
        name: f"if({is_finite}, {value}, NULL)" for name, value in components.items()
    }
