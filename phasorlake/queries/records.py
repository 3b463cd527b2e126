"""Queries that decode data frames."""

from pyspark.sql import DataFrame, SparkSession

from phasorlake.operators import (
    binding,
    device_events,
    legacy,
    measurements,
    records,
    traffic,
)
from phasorlake.operators.configs import configurations
from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.tables import load, load_tables


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return binding.bind_records(load(spark, data_dir, "frames"))


def frequency_series(
    spark: SparkSession, data_dir: str, pmu_index: int = 1
) -> DataFrame:
    """Run the main batch job: extract one PMU's frequency (the first by default) per stored frame."""
    return records.frequency_series(_load_records(spark, data_dir), pmu_index)


def decode_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each data frame into a nested row of raw values, using its device's layout."""
    return records.decode_data(_load_records(spark, data_dir))


def undecodable_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intact data frames that ``decode_data`` rejects, with the rejection reason."""
    rejects = binding.select_rejects(
        binding.bind_config(load(spark, data_dir, "frames"))
    )
    return rejects.selectExpr(*FRAME_KEY, "reason", "hex(frame) AS frame_hex")


def decode_default_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode 50-byte data frames as one PMU with three float phasors, ignoring any configuration."""
    matching_records = records.bind_fixed_layout(
        load(spark, data_dir, "frames")
    ).filter("outcome = 'record'")
    fields = records.select_fields(
        matching_records, ["SOC", "1-STAT", "1-PHASORS", "1-FREQ", "1-DFREQ"]
    )
    return fields.toDF(*FRAME_KEY, "soc", "stat", "phasor_values", "freq", "dfreq")


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of fields from the header and the first two PMUs, one column per key."""
    keys = ["SOC", "1-STAT", "1-FREQ", "1-DIGITAL", "2-PHASORS", "2-FREQ", "2-ANALOG"]
    return records.select_fields(_load_records(spark, data_dir), keys)


def legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PMU's values and status strings in the legacy client format."""
    return legacy.to_legacy_records(_load_records(spark, data_dir))


def pmu_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and PMU, with its station and all its raw values."""
    return measurements.extract_pmu_measurements(_load_records(spark, data_dir))


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each PMU's status word into typed flags."""
    return measurements.decode_status_flags(_load_records(spark, data_dir))


def phasor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw phasor."""
    return measurements.extract_phasor_values(_load_records(spark, data_dir))


def frequency_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every PMU's raw frequency and rate of change of frequency."""
    return measurements.frequency_values(_load_records(spark, data_dir))


def analog_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every analog value with its channel name."""
    return measurements.extract_analog_values(_load_records(spark, data_dir))


def digital_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every digital word, with the inputs that differ from their normal state."""
    return measurements.extract_digital_words(_load_records(spark, data_dir))


def engineering_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert phasors to volts or amperes in rectangular and polar form, with time and channel."""
    return measurements.to_engineering_units(_load_records(spark, data_dir))


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each PMU's device error, synchronization loss and trigger episodes."""
    return device_events.status_episodes(_load_records(spark, data_dir))


def digital_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every state transition of a breaker or switch input, with the input name."""
    configs = configurations(load(spark, data_dir, "frames"))
    return device_events.digital_transitions(_load_records(spark, data_dir), configs)


def frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stream's decoded frames per second of device time."""
    return traffic.frame_counts(frequency_series(spark, data_dir))


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decoded, duplicate, corrupt and undecodable frames in each stream."""
    frames, sessions = load_tables(spark, data_dir, "frames", "device_sessions")
    return traffic.stream_quality_report(frames, sessions)


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps against each stream's configured rate, so missing frames can be requested again."""
    return traffic.data_gaps(_load_records(spark, data_dir))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frames with an implausible device timestamp."""
    return traffic.clock_faults(_load_records(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency quantiles for each endpoint."""
    sessions = load(spark, data_dir, "device_sessions")
    return traffic.estimate_latency_quantiles(_load_records(spark, data_dir), sessions)


def distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traffic counts per hour and per day."""
    return traffic.estimate_distinct_traffic(load(spark, data_dir, "frames"))
