"""The selections of readings that the studies start from.

Each filters and narrows the rows first, so that removing copies shuffles only a few numbers.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lag, lead, lit, when

from phasorlake.functions import clock, phasor, status
from phasorlake.plans.series import with_overlapping_time_blocks
from phasorlake.schemas import READING_KEY

# A longer pause between two readings of a PMU breaks its series.
MAX_GAP_US = clock.SECOND


def deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """``pmu_id``, ``event_time`` and the given columns of every reading, without copies."""
    # Joins add this filter to some branches of a plan. With it on all, they share one shuffle.
    keyed = readings.filter("pmu_id IS NOT NULL AND event_time IS NOT NULL")
    return keyed.select(*READING_KEY, *columns).dropDuplicates(READING_KEY)


def is_valid_sample() -> Column:
    """Whether a reading is trusted and has a finite frequency."""
    return status.is_trusted() & phasor.is_finite("freq_hz")


def get_frequency_samples(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """The trusted readings with a finite ``freq_hz``."""
    return deduplicate_readings(readings.filter(is_valid_sample()), "freq_hz", *columns)


class GlitchFilterConfig(NamedTuple):
    """Which samples are faults of the device although it doesn't flag them.

    A spike lies more than ``spike_hz`` above or below both of its neighbours. With ``frozen``, a
    sample that equals both is a fault too. ``Glitches(math.inf, False)`` keeps every sample.
    """

    spike_hz: float = 0.12
    frozen: bool = True


def remove_glitches(
    samples: DataFrame, glitches: GlitchFilterConfig = GlitchFilterConfig()
) -> DataFrame:
    """The frequency samples that are no glitches."""
    in_block = Window.partitionBy("pmu_id", "time_block").orderBy("time_us")
    steps = {
        name: when(
            F.abs(col("time_us") - neighbour("time_us").over(in_block)) <= MAX_GAP_US,
            col("freq_hz") - neighbour("freq_hz").over(in_block),
        )
        for name, neighbour in (("back", lag), ("ahead", lead))
    }
    is_spike = (
        expr("greatest(least(back, ahead), -greatest(back, ahead))") > glitches.spike_hz
    )
    is_glitch = is_spike | expr("back = 0 AND ahead = 0") & lit(glitches.frozen)
    return (
        with_overlapping_time_blocks(samples, "event_time", MAX_GAP_US, MAX_GAP_US)
        .withColumns(steps)
        .filter(~col("in_margin") & ~is_glitch.eqNullSafe(True))
        .select(*samples.columns)
    )


def get_voltage_angles(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """The trusted readings whose first voltage has a finite angle, as ``angle_rad``."""
    angle = phasor.get_phase("voltages")["angle_rad"]
    usable = readings.filter(status.is_trusted() & phasor.is_finite(angle))
    return deduplicate_readings(usable, angle.alias("angle_rad"), *columns)


def get_first_phase_phasors(readings: DataFrame) -> DataFrame:
    """The trusted readings with a usable first voltage, as the complex ``v``.

    ``i`` is the first current and ``amperes`` its magnitude; they are null unless it is usable.
    """
    voltage = phasor.get_phase("voltages")
    current = phasor.get_phase("currents")
    current = when(phasor.is_usable(current), current)
    values = {
        **phasor.Complex.from_polar(voltage).columns("v"),
        **phasor.Complex.from_polar(current).columns("i"),
        "amperes": current["magnitude"],
    }
    usable = readings.filter(status.is_trusted() & phasor.is_usable(voltage))
    return deduplicate_readings(usable.withColumns(values), *values)


def with_deviation(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """The samples of PMUs with a registered nominal frequency, with ``deviation_hz`` from it."""
    nominal = sites.filter(isnotnull("nominal_hz")).select("pmu_id", "nominal_hz")
    deviation = col("freq_hz") - col("nominal_hz")
    return (
        samples.join(nominal, "pmu_id")
        .withColumn("deviation_hz", deviation)
        .drop("nominal_hz")
    )


def get_pmu_areas(sites: DataFrame) -> DataFrame:
    """``pmu_id`` and ``grid_area`` of the PMUs that have an area."""
    return sites.filter(isnotnull("grid_area")).select("pmu_id", "grid_area")
