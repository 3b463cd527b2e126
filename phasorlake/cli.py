"""Command-line interface. Spark settings come from ``spark-submit`` or ``spark-defaults.conf``.

Each job is a subcommand whose options are derived from its function signature: input tables become
path options, and scalar parameters become options of the same name.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from phasorlake import schemas
from phasorlake.jobs import archive, daily, measurements, retention, snapshot, studies
from phasorlake.queries import all_queries
from phasorlake.sources import captures, endpoints, landing, tables
from phasorlake.sources.scratch import scratch_scope
from phasorlake.sources.store import overwrite_table
from phasorlake.streaming import chunks, fleet, frames, readings
from phasorlake.streaming.runner import TRIGGER_EVERY_SECOND, TRIGGER_AVAILABLE_NOW

JOBS = (
    fleet.live_fleet_ingest,
    endpoints.collect_endpoints,
    endpoints.stop_collecting,
    fleet.connection_log,
    chunks.frequency_stream,
    chunks.split_stream,
    chunks.bind_stream,
    frames.record_stream,
    frames.frame_counts_stream,
    frames.route_frames_stream,
    readings.frequency_alarm_stream,
    readings.angle_alarm_stream,
    readings.latest_state_stream,
    readings.reporting_spells_stream,
    measurements.write_frequency_series,
    measurements.write_measurements,
    measurements.export_frequency_csv,
    measurements.ingest_captures,
    snapshot.session_snapshot,
    daily.incremental_ingest,
    daily.device_catalog_upsert,
    retention.store_frames,
    retention.frame_retention,
    archive.archive_frames_merge,
    archive.backfill_merge,
    studies.write_config_history,
    studies.write_frequency_rollup,
    studies.write_trends,
    studies.write_trigger_captures,
    studies.write_oscillation_modes,
    studies.write_disturbance_locations,
    studies.score_anomalies,
    studies.cluster_disturbances,
    studies.classify_disturbances,
    studies.forecast_frequency,
)

# Maps job parameter names to table names where the two differ.
_TABLES = {
    "sessions": "device_sessions",
    "sites": "pmu_sites",
    "lines": "grid_lines",
    "backfills": "reading_backfills",
    "windows": "review_windows",
}
# Limits console output only; the output table has every field of every configuration in a batch.
_MAX_FIELDS_SHOWN = 500
_CAPTURES, _LANDING = "captures:", "landing:"
_DEVICE_URL_PREFIX = "tcp://"
_INPUT_HELP = {
    "chunks": f"Parquet chunks, {_CAPTURES}FOLDER for captures, or a collector's {_LANDING}FOLDER",
    "endpoints": f"Parquet endpoints, or {_DEVICE_URL_PREFIX}HOST:PORT for a single device",
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _read(spark: SparkSession, table: str, path: str, streaming: bool) -> DataFrame:
    if table == "chunks" and path.startswith(_CAPTURES):
        read = captures.stream_captures if streaming else captures.read_captures
        return read(spark, path.removeprefix(_CAPTURES))
    if table == "chunks" and path.startswith(_LANDING):
        read = landing.stream_landed if streaming else landing.read_landed
        return read(spark, path.removeprefix(_LANDING))
    if table == "endpoints" and path.startswith(_DEVICE_URL_PREFIX):
        host, _, port = path.removeprefix(_DEVICE_URL_PREFIX).rpartition(":")
        return spark.createDataFrame([(host, host, int(port), None)], schemas.ENDPOINTS)
    return (tables.stream_table if streaming else tables.read_table)(spark, table, path)


def _show_batch(rows: DataFrame, _: int) -> None:
    rows.show(truncate=False)


def _show_configs(listing: DataFrame, _: int) -> None:
    if not listing.isEmpty():
        listing.orderBy(*schemas.FRAME_KEY, "field_position").show(
            _MAX_FIELDS_SHOWN, truncate=False
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        if annotation is DataFrame:
            table = _TABLES.get(name, name)
            help_text = _INPUT_HELP.get(table, f"Parquet {table}")
            parser.add_argument(option, required=True, metavar="PATH", help=help_text)
        elif annotation is str:
            parser.add_argument(option, required=True, metavar="FOLDER")
        elif annotation is bool:
            parser.add_argument(option, action="store_true")
        elif annotation in (int, int | None, float):
            numeric_type = float if annotation is float else int
            parser.add_argument(
                option,
                type=numeric_type,
                default=parameter.default,
                metavar="N",
                help="default: %(default)s",
            )
        elif name == "trigger":
            parser.add_argument(
                "--catch-up",
                dest=name,
                action="store_const",
                const=TRIGGER_AVAILABLE_NOW,
                default=TRIGGER_EVERY_SECOND,
                help="end once all present input is processed, instead of running every second",
            )
        elif name == "sink":
            parser.add_argument(
                "--show",
                dest=name,
                action="store_const",
                const=_show_batch,
                help="print each batch's first rows",
            )
        elif name == "config_sink":
            parser.set_defaults(config_sink=_show_configs)


def _run_job(job: Callable, spark: SparkSession, options: dict) -> None:
    signature = inspect.signature(job)
    for position, (name, parameter) in enumerate(signature.parameters.items()):
        if parameter.annotation is SparkSession:
            options[name] = spark
        elif parameter.annotation is DataFrame:
            streaming = position == 0 and signature.return_annotation is StreamingQuery
            options[name] = _read(
                spark, _TABLES.get(name, name), options[name], streaming
            )
    result = job(**options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show()


def _run_query(spark: SparkSession, options: dict) -> None:
    result_df = all_queries()[options["name"]](spark, options["data"])
    if options["output"]:
        result_df = overwrite_table(
            result_df, options["output"], options["name"], file_format=options["format"]
        )
    result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "phasorlake", description="Spark jobs for power-grid telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in all_queries().items():
        command = query_subparsers.add_parser(
            name,
            help=_get_docstring_summary(query),
            description=_get_docstring_summary(query),
        )
        command.add_argument(
            "--data", required=True, metavar="FOLDER", help="holds <table>.parquet"
        )
        command.add_argument(
            "--output", metavar="FOLDER", help="a store to write the result to"
        )
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        command.set_defaults(run=_run_query)
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
        )
        _add_job_options(command, job)
        command.set_defaults(run=partial(_run_job, job))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    spark = SparkSession.builder.appName("phasorlake").getOrCreate()
    with scratch_scope(spark):
        options.pop("run")(spark, options)
