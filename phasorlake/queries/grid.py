"""Grid analytics queries over the readings archive."""

from pyspark.sql import DataFrame, SparkSession

from phasorlake.analytics import frequency, lines, quality, spectrum, voltage, wide_area
from phasorlake.jobs import studies
from phasorlake.sources.scratch import new_scratch_path
from phasorlake.sources.tables import load, load_tables


def pmu_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good, flagged and late readings per PMU and day, including PMUs with no readings."""
    return quality.compute_pmu_daily_quality(
        *load_tables(spark, data_dir, "readings", "pmu_sites")
    )


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods where a device repeats the same frequency while reporting a good status."""
    return quality.detect_stuck_values(load(spark, data_dir, "readings"))


def align_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-align each area's readings like a data concentrator and compute the area frequency."""
    return quality.align_readings(
        *load_tables(spark, data_dir, "readings", "pmu_sites")
    )


def reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each PMU's readings into reporting sessions."""
    return quality.compute_reporting_sessions(load(spark, data_dir, "readings"))


def frequency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-PMU frequency rollups by second, minute, hour and day for dashboards."""
    readings = load(spark, data_dir, "readings")
    return studies.write_frequency_rollup(readings, new_scratch_path(spark, "rollup"))


def frequency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily frequency quantiles for each area."""
    return frequency.estimate_frequency_quantiles(
        *load_tables(spark, data_dir, "readings", "pmu_sites")
    )


def resample_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every PMU's frequency to a common time grid of ten samples per second."""
    return frequency.resample_frequency(load(spark, data_dir, "readings"))


def frequency_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods where a PMU's frequency was outside the normal band."""
    return frequency.detect_frequency_excursions(
        *load_tables(spark, data_dir, "readings", "pmu_sites")
    )


def frequency_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when under- and over-frequency alarms were raised and cleared."""
    return frequency.detect_frequency_alarms(
        *load_tables(spark, data_dir, "readings", "pmu_sites")
    )


def steepest_rocof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's top ten rates of change of frequency (ROCOF) over half a second."""
    return frequency.steepest_rocof(
        *load_tables(spark, data_dir, "readings", "pmu_sites")
    )


def trend_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each frequency series with a 5 mHz tolerance and write it for long-term storage."""
    return studies.write_trends(
        load(spark, data_dir, "readings"), new_scratch_path(spark, "trends")
    )


def oscillation_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each PMU's dominant oscillation between 0.1 and 2 Hz per ten-second window."""
    return spectrum.compute_oscillation_spectrum(load(spark, data_dir, "readings"))


def trigger_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each area's readings around every device trigger and return a summary."""
    readings, sites = load_tables(spark, data_dir, "readings", "pmu_sites")
    return studies.write_trigger_captures(
        readings, sites, new_scratch_path(spark, "triggers")
    )


def voltage_sags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect voltage sags and report their duration, depth and whether the voltage recovered."""
    return voltage.voltage_sags(*load_tables(spark, data_dir, "readings", "pmu_sites"))


def sequence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symmetrical components and unbalance of every three-phase voltage."""
    return voltage.compute_sequence_components(load(spark, data_dir, "readings"))


def unwrap_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap each PMU's voltage angle into a continuous series."""
    return voltage.unwrap_angles(load(spark, data_dir, "readings"))


def power_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active and reactive power flowing into each metered line, per minute."""
    return lines.power_flow(*load_tables(spark, data_dir, "readings", "grid_lines"))


def angle_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the voltage angle difference across each line at every timestamp."""
    return lines.angle_differences(
        *load_tables(spark, data_dir, "readings", "grid_lines")
    )


def line_impedance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metered line's impedance and its deviation from the registry value."""
    return lines.line_impedance_fit(
        *load_tables(spark, data_dir, "readings", "grid_lines")
    )


def grid_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of connected PMUs that share the same frequency, per second."""
    return wide_area.detect_grid_islands(
        *load_tables(spark, data_dir, "readings", "grid_lines")
    )


def wide_area_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the frequency disturbances of neighbouring PMUs into one row per incident."""
    tables = load_tables(spark, data_dir, "readings", "pmu_sites", "grid_lines")
    return wide_area.detect_wide_area_events(*tables)
