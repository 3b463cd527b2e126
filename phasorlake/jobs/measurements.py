"""Jobs that decode stored frames or captured bytes into measurement tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from phasorlake.functions import clock, header, wire
from phasorlake.operators import binding
from phasorlake.operators.configs import parse_valid_configs, decode_configs
from phasorlake.operators.measurements import extract_pmu_readings, with_channels
from phasorlake.operators.records import frequency_series
from phasorlake.operators.splitting import split_frames
from phasorlake.schemas import FRAME_KEY, PMU_ROW_KEY
from phasorlake.sources.store import Commit, Store, WritableStore, overwrite_table

_VALUE_COLUMNS = [
    "pmu_idcode",
    "event_date",
    "event_time",
    "stat",
    "freq_hz",
    "rocof_hz_s",
]
_CHANNEL_COLUMNS = ["voltages", "currents", "analogs", "digitals"]
_STREAM_COUNT_COLUMNS = [
    "byte_count",
    "frame_bytes",
    "skipped_bytes",
    "configs",
    "records",
    "pmu_rows",
    "undecodable",
    "other_frames",
]


def _replace_measurements(
    commit: Commit, outcomes: DataFrame, channels: bool
) -> DataFrame:
    """Decode bound frames into ``measurements``, and return the rejected frames.

    To use a single pass and write, each rejected frame is carried as a row without a PMU. Its
    bytes and reason go in the ``rejected`` column, which is always null in the table itself.
    """
    columns = [*PMU_ROW_KEY, *_VALUE_COLUMNS, *(_CHANNEL_COLUMNS if channels else [])]
    is_record = col("outcome") == "record"
    candidates = outcomes.filter(
        is_record | col("outcome").isin(*binding.REJECTED)
    ).withColumns(
        {
            "layout": when(is_record, col("layout")).otherwise(array(lit(None))),
            "event_time": when(is_record, header.event_time()),
        }
    )
    decoded = (
        with_channels(extract_pmu_readings(candidates))
        if channels
        else extract_pmu_readings(candidates)
    )
    rows = decoded.withColumn("event_date", clock.utc_date("event_time")).select(
        *columns, when(~is_record, struct("frame", "outcome")).alias("rejected")
    )
    _, rejects = commit.replace_except(
        "measurements", rows, isnotnull("rejected"), "event_date"
    )
    return binding.select_rejects(rejects.select(*FRAME_KEY, "rejected.*"))


def write_frequency_series(
    frames: DataFrame, output: str, pmu_index: int = 1
) -> DataFrame:
    """Write one PMU's frequency for every stored frame to ``frequency_series``, and return it."""
    series = frequency_series(binding.bind_records(frames), pmu_index)
    return overwrite_table(series, output, "frequency_series")


def write_measurements(
    frames: DataFrame, output: str, channels: bool = False
) -> DataFrame:
    """Decode stored frames into engineering units, and return the table as written.

    Overwrites ``measurements`` (one row per record and PMU, partitioned by event date) and
    ``quarantine`` (corrupt and undecodable frames with a reason). With ``channels``, the rows also
    include voltages, currents, analogs and digital words.
    """
    store = WritableStore(frames.sparkSession, output)
    with store.commit() as commit:
        rejects = _replace_measurements(
            commit, binding.frame_outcomes(frames), channels
        )
        commit.replace("quarantine", rejects)
    return store.read("measurements").drop("rejected")


def export_frequency_csv(
    frames: DataFrame, sessions: DataFrame, output: str
) -> DataFrame:
    """Export every station's frequency as CSV for external tools, and return it as read back.

    Overwrites ``frequency``, which is partitioned by endpoint. Not every ID is a valid directory
    name, so the partition value is URL-encoded and each row also includes the original ID.
    """
    csv_rows = (
        extract_pmu_readings(binding.bind_records(frames))
        .select(*PMU_ROW_KEY, "station", "event_time", "freq_hz")
        .join(sessions.select("stream_id", "endpoint_id"), "stream_id", "left")
        .selectExpr(
            "endpoint_id",
            "* EXCEPT (endpoint_id)",
            "url_encode(endpoint_id) AS endpoint",
        )
    )
    exported = overwrite_table(
        csv_rows, output, "frequency", partition_by="endpoint", file_format="csv"
    )
    return exported.drop("endpoint")


def ingest_captures(chunks: DataFrame, output: str) -> DataFrame:
    """Load captured bytes into tables, and return per-stream counts that reconcile every byte.

    Overwrites ``frames`` (valid frames with header fields), ``configs``, ``measurements`` and
    ``quarantine`` (skipped bytes and undecodable frames with a reason) in a single commit.
    """
    segments = split_frames(chunks).select(
        *FRAME_KEY,
        when(col("intact"), header.frame_type()).alias("frame_type"),
        *header.fields(),
        "frame",
    )
    store = WritableStore(chunks.sparkSession, output)
    with store.commit() as commit:
        frames, skipped = commit.replace_except(
            "frames", segments, isnull("frame_type")
        )
        frames = frames.selectExpr(*FRAME_KEY, "frame", "frame_type AS destination")
        config_frames = frames.filter("destination = 'Config-2'")
        commit.replace("configs", decode_configs(parse_valid_configs(config_frames)))
        outcomes = binding.resolve_frames(
            frames, config_frames, block_bits=binding.BYTE_BLOCK_BITS
        )
        undecodable = _replace_measurements(commit, outcomes, channels=True)
        skipped = skipped.selectExpr(*FRAME_KEY, "frame", "'skipped_bytes' AS reason")
        commit.replace("quarantine", undecodable.unionByName(skipped))
    return _compute_stream_counts(store, chunks.select("stream_id"))


def _compute_stream_counts(store: Store, streams: DataFrame) -> DataFrame:
    """Aggregate the output tables per stream, counting non-quarantined data frames as records."""
    is_skipped = "reason = 'skipped_bytes'"
    metrics_by_table = {
        "frames": {
            "byte_count": "frame_size",
            "frame_bytes": "frame_size",
            "records": "int(frame_type = 'Data')",
            "other_frames": "int(frame_type NOT IN ('Data', 'Config-2'))",
        },
        "configs": {"configs": "1"},
        "measurements": {"pmu_rows": "1"},
        "quarantine": {
            "byte_count": f"if({is_skipped}, length(frame), 0)",
            "skipped_bytes": f"if({is_skipped}, length(frame), 0)",
            "records": "-int(reason IN ('no_config', 'bad_layout'))",
            "undecodable": f"int(NOT {is_skipped})",
        },
    }
    for table, metrics in metrics_by_table.items():
        rows = store.read(table).select("stream_id", *wire.columns(**metrics))
        streams = streams.unionByName(rows, allowMissingColumns=True)
    return streams.groupBy("stream_id").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _STREAM_COUNT_COLUMNS)
    )
