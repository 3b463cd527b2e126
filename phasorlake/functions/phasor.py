"""Complex arithmetic on pairs of columns."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    atan2,
    col,
    cos,
    degrees,
    get,
    hypot,
    lit,
    sin,
    try_divide,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and infinities; propagate nulls."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def get_phase(phasors: str, index: int = 0) -> Column:
    """Return the magnitude and angle of phase A, B or C (index 0 to 2); null if out of bounds."""
    return get(phasors, index)


def is_usable(polar: Column) -> Column:
    """Check that a struct's ``magnitude`` and ``angle_rad`` are both finite."""
    return is_finite(polar["magnitude"]) & is_finite(polar["angle_rad"])


def lowest_magnitude(phasors: str) -> Column:
    """Return the minimum finite magnitude across all phases, or null if there is none."""
    return finite_or_null(array_min(array_remove(f"{phasors}.magnitude", -math.inf)))


def has_three_phases(phasors: str) -> Column:
    """Check that phases A, B and C are all present and finite."""
    a, b, c = (is_usable(get_phase(phasors, index)) for index in range(3))
    return a & b & c


def to_wrapped_degrees(radians: Column) -> Column:
    """Convert radians to degrees, wrapped to (-180, 180]."""
    angle = degrees(radians) % 360.0
    return (
        when(angle > 180, angle - 360).when(angle <= -180, angle + 360).otherwise(angle)
    )


@dataclass(frozen=True)
class Complex:
    """A complex number represented by real and imaginary columns."""

    re: Column
    im: Column

    @classmethod
    def from_polar(cls, polar: Column) -> "Complex":
        """Create from a struct of ``magnitude`` and ``angle_rad``."""
        magnitude = polar["magnitude"]
        angle = polar["angle_rad"]
        return cls(magnitude * cos(angle), magnitude * sin(angle))

    @classmethod
    def constant(cls, value: complex) -> "Complex":
        """Create a complex literal."""
        return cls(lit(value.real), lit(value.imag))

    @classmethod
    def named(cls, name: str) -> "Complex":
        """Create from the two columns produced by ``columns(name)``."""
        return cls(col(f"{name}_re"), col(f"{name}_im"))

    def columns(self, name: str) -> dict[str, Column]:
        """Return two double columns, which hash aggregates handle faster than a struct."""
        return {f"{name}_re": self.re, f"{name}_im": self.im}

    def __add__(self, other: "Complex") -> "Complex":
        return Complex(self.re + other.re, self.im + other.im)

    def __sub__(self, other: "Complex") -> "Complex":
        return Complex(self.re - other.re, self.im - other.im)

    def __mul__(self, other: "Complex") -> "Complex":
        return Complex(
            self.re * other.re - self.im * other.im,
            self.re * other.im + self.im * other.re,
        )

    def __truediv__(self, other: "Complex") -> "Complex":
        return (self * other.conjugate()).scaled(
            try_divide(lit(1), F.pow(other.modulus(), 2))
        )

    def scaled(self, factor: Column) -> "Complex":
        """Multiply by a real scalar."""
        return Complex(self.re * factor, self.im * factor)

    def conjugate(self) -> "Complex":
        """Return the complex conjugate."""
        return Complex(self.re, -self.im)

    def modulus(self) -> Column:
        """Return the magnitude."""
        return hypot(self.re, self.im)

    def angle(self) -> Column:
        """Return the phase angle in radians, in (-pi, pi]. Negative zero is treated as zero."""
        return atan2(self.im + 0.0, self.re + 0.0)
