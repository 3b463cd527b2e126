"""Incremental frame decoding that gives the same result as a full recompute.

An in-order frame only needs its stream's latest configuration, which is kept as state between
loads. A late or retracted Config-2 frame, however, changes how the stored frames up to the next
configuration are decoded. Those frames are reprocessed, and any rows that differ are corrected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from phasorlake.jobs.progress import UNBOUNDED_POSITION, HistoryTable, IncrementalLoad
from phasorlake.operators.binding import bind_checked
from phasorlake.operators.configs import config_report, parse_valid_configs
from phasorlake.operators.frames import with_destination
from phasorlake.plans.series import SEQ_BLOCK_BITS
from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.changes import as_inserts, merge_changes, compute_changes
from phasorlake.sources.scratch import materialize
from phasorlake.sources.store import Commit

# Checked frames with their destination, plus a separate copy of just the Config-2 frames.
# Duplicates within a single load are stored as is; binding deduplicates them.
FRAMES = HistoryTable("frames")
CONFIG_FRAMES = HistoryTable("config_frames")
CONFIGS_TABLE = "configurations"
# Each history table block holds about a million frames per stream.
HISTORY_SEQ_BITS = 20

LAST_CONFIG_SCHEMA = "config: struct<seq: bigint, frame: binary>"

_IS_DATA = "destination = 'Data'"
_IS_CONFIG = "destination = 'Config-2'"


@dataclass(frozen=True)
class DecodeSpec:
    """How a job decodes bound data frames and where it writes the results.

    ``decode`` returns at most one ``results`` row per frame, with its ``stream_id`` and ``seq``.
    If ``lists_configs`` is set, the fields of each new configuration are appended to
    ``CONFIGS_TABLE`` and passed to ``config_sink`` with the load's commit number.
    """

    results: HistoryTable
    decode: Callable[[DataFrame], DataFrame]
    lists_configs: bool = False
    config_sink: Callable[[DataFrame, int], None] | None = None


def record_configs(
    load: IncrementalLoad, changes: DataFrame, decoding: DecodeSpec
) -> None:
    """Store the Config-2 frames from changes to ``FRAMES``, and report their fields if enabled."""
    config_frames = (
        changes.filter(_IS_CONFIG).select(*FRAME_KEY, "frame", "retracted").distinct()
    )
    config_frames = load.correct(CONFIG_FRAMES, config_frames).filter("NOT retracted")
    if decoding.lists_configs:
        report = load.commit.append(
            CONFIGS_TABLE, config_report(parse_valid_configs(config_frames))
        )
        if decoding.config_sink:
            decoding.config_sink(report, load.commit.number)


def get_last_loaded_configs(keys: DataFrame) -> DataFrame:
    """Return the last previously loaded Config-2 frame for each of ``keys``."""
    return keys.filter("carry.config IS NOT NULL").select("stream_id", "carry.config.*")


def _get_surrounding_configs(
    load: IncrementalLoad, keys: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return unretracted Config-2 frames in or next to the changes, plus each stream's latest."""
    configs = get_last_loaded_configs(keys)
    if not (late_keys := keys.filter("low <= carry.config.seq")).isEmpty():
        late_changes = changes.join(late_keys.select("stream_id", "reach"), "stream_id")
        bounds = F.min("seq").alias("start"), (F.max("seq") + 1).alias("until")
        ranges = late_changes.filter("seq <= reach").groupBy("stream_id").agg(*bounds)
        ranges = materialize(
            ranges.join(late_keys, "stream_id").filter("start <= carry.config.seq")
        )
        configs = (
            configs.unionByName(
                load.nearest(CONFIG_FRAMES, ranges, "start", backwards=True)
            )
            .unionByName(load.stored(CONFIG_FRAMES, ranges, "start", "until"))
            .unionByName(load.nearest(CONFIG_FRAMES, ranges, "until"))
            .distinct()
        )
    return materialize(merge_changes(configs, changes.filter(_IS_CONFIG), FRAME_KEY))


def _find_stale_ranges(
    invalidating_changes: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return each stream's ``[start, until)`` range in which stored results may be stale."""
    bounds = invalidating_changes.groupBy("stream_id").agg(
        F.min("seq").alias("start"),
        F.max("seq").alias("last"),
        expr(f"max(seq) FILTER (WHERE {_IS_CONFIG}) AS last_config"),
    )
    next_config_seq = (
        f"coalesce(min(seq) FILTER (WHERE seq > last_config), {UNBOUNDED_POSITION})"
    )
    return (
        bounds.join(configs.select(FRAME_KEY), "stream_id", "left")
        .groupBy(bounds.columns)
        .agg(
            expr(
                f"greatest(last + 1, nvl2(last_config, {next_config_seq}, NULL)) AS until"
            )
        )
        .select("stream_id", "start", "until")
    )


def rebind(
    load: IncrementalLoad,
    keys: DataFrame,
    changes: DataFrame,
    decoding: DecodeSpec,
    block_bits: int = SEQ_BLOCK_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Return result changes caused by changes to ``FRAMES``, and each stream's last ``config``.

    ``keys`` must be a subset of the load's keys, and no change may precede its stream's ``low``.
    """
    configs = _get_surrounding_configs(load, keys, changes)
    last_configs = configs.groupBy("stream_id").agg(
        expr("max(struct(seq, frame)) AS config")
    )

    def decode(frames: DataFrame) -> DataFrame:
        return decoding.decode(bind_checked(frames, configs, block_bits=block_bits))

    data_changes = changes.filter(_IS_DATA)
    invalidating_changes = changes.join(
        keys.select("stream_id", "reach"), "stream_id"
    ).filter(f"({_IS_CONFIG} OR retracted) AND seq <= reach")
    if invalidating_changes.isEmpty():
        return as_inserts(decode(data_changes.drop("retracted"))), last_configs
    stale_ranges = materialize(
        _find_stale_ranges(invalidating_changes, configs).join(
            keys.drop("carry"), "stream_id"
        )
    )
    frames, results = (
        load.stored(table, stale_ranges, "start", "until")
        for table in (FRAMES, decoding.results)
    )
    recomputed = decode(merge_changes(frames.filter(_IS_DATA), data_changes, FRAME_KEY))
    return compute_changes(results, recomputed, FRAME_KEY), last_configs


def decode_load(commit: Commit, frames: DataFrame, decoding: DecodeSpec) -> DataFrame:
    """Validate, store and decode new frames, and return the changes to the results table."""
    load = IncrementalLoad(
        commit,
        frames,
        FRAMES,
        HISTORY_SEQ_BITS,
        carry_type=f"struct<{LAST_CONFIG_SCHEMA}>",
    )
    new_frames = load.append(FRAMES, with_destination(load.rows))
    has_new_configs = not new_frames.filter(_IS_CONFIG).isEmpty()
    if has_new_configs or CONFIG_FRAMES.name not in commit.store:
        commit.meanwhile(record_configs, load, as_inserts(new_frames), decoding)
    if not (has_new_configs or load.is_late):
        load.remember()
        bound = bind_checked(
            new_frames.filter(_IS_DATA), get_last_loaded_configs(load.keys)
        )
        return as_inserts(load.append(decoding.results, decoding.decode(bound)))
    changes, last_configs = rebind(load, load.keys, as_inserts(new_frames), decoding)
    load.remember(last_configs.selectExpr("stream_id", "struct(config) AS carry"))
    if load.is_late:
        return load.correct(decoding.results, changes)
    return as_inserts(load.append(decoding.results, changes.drop("retracted")))
