"""Queries on device configurations and sessions."""

from pyspark.sql import DataFrame, SparkSession

from phasorlake.jobs import daily, studies
from phasorlake.operators import configs, fleet
from phasorlake.sources.scratch import new_scratch_path
from phasorlake.sources.tables import load, load_tables


def _load_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return configs.configurations(load(spark, data_dir, "frames"))


def decode_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each configuration into one nested row with all its PMUs and channels."""
    return configs.decode_configs(_load_configs(spark, data_dir))


def config_pmus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured PMU's station, formats, channel counts and nominal frequency."""
    return configs.config_pmus(_load_configs(spark, data_dir))


def config_phasor_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured phasor channel with its name, type and scale."""
    return configs.config_phasor_channels(_load_configs(spark, data_dir))


def config_analog_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured analog channel with its name, measurement type and user scale."""
    return configs.config_analog_channels(_load_configs(spark, data_dir))


def config_digital_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured digital input with its name, normal state and validity."""
    return configs.config_digital_channels(_load_configs(spark, data_dir))


def config_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configuration as human-readable key-value pairs, in wire order."""
    return configs.config_report(_load_configs(spark, data_dir))


def config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's configuration versions, collapsing repeated configurations."""
    frames, sessions = load_tables(spark, data_dir, "frames", "device_sessions")
    return studies.write_config_history(
        frames, sessions, new_scratch_path(spark, "config_history")
    )


def channel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels added, removed or changed between an endpoint's successive configurations."""
    sessions = load(spark, data_dir, "device_sessions")
    return fleet.channel_changes(_load_configs(spark, data_dir), sessions)


def device_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily data in two loads and return the catalog of each PMU's latest settings."""
    frames, sessions = load_tables(spark, data_dir, "frames", "device_sessions")
    output_path = new_scratch_path(spark, "catalog")
    return daily.device_catalog_upsert(frames, sessions, output_path, max_loads=2)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the manually maintained registry and the latest device configs."""
    sessions, sites = load_tables(spark, data_dir, "device_sessions", "pmu_sites")
    return fleet.registry_audit(_load_configs(spark, data_dir), sessions, sites)


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's connection outages and the number of failed attempts during each."""
    return fleet.endpoint_outages(load(spark, data_dir, "device_sessions"))
