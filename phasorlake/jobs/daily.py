"""Incremental jobs that update a table in batches of whole UTC arrival days.

Each day's row count and checksum are recorded in the same commit as its rows. Loads are therefore
atomic and idempotent, and a day that receives more rows is reprocessed.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from phasorlake.functions import clock, header, units
from phasorlake.jobs.days import find_changed_days, filter_by_days
from phasorlake.jobs.progress import HistoryTable
from phasorlake.jobs.rebinding import DecodeSpec, decode_load
from phasorlake.operators.configs import configurations
from phasorlake.operators.fleet import catalog_entries, get_latest_catalog_entries
from phasorlake.operators.records import get_pmu_block
from phasorlake.schemas import FRAME_KEY
from phasorlake.sources.store import Commit, Store, WritableStore

DECODED = HistoryTable("decoded")


def load_days(
    frames: DataFrame,
    output: str,
    max_loads: int | None,
    process_batch: Callable[[Commit, DataFrame], object],
) -> Store:
    """Process new and changed days, oldest first, one at a time or in up to ``max_loads`` batches."""
    store = WritableStore(frames.sparkSession, output)
    changed_days = find_changed_days(
        frames, "received_at", FRAME_KEY, store.notes.get("days", {})
    )
    days = list(changed_days)
    batch_size = max(math.ceil(len(days) / max_loads), 1) if max_loads else 1
    batches = [
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    ]
    # The first run creates the tables even if the input is empty.
    for batch in batches if batches or store.tables else [[]]:
        loaded_days = store.notes.get("days", {}) | {
            day: changed_days[day] for day in batch
        }
        with store.commit(days=loaded_days) as commit:
            process_batch(commit, filter_by_days(frames, "received_at", batch))
    return store


def _build_decoded_rows(bound: DataFrame) -> DataFrame:
    is_record = col("outcome") == "record"
    return bound.select(
        *FRAME_KEY,
        clock.utc_date("received_at").alias("received_date"),
        "outcome",
        "config_seq",
        when(is_record, header.event_time()).alias("event_time"),
        when(is_record, expr(units.freq_hz(get_pmu_block(1)))).alias("freq_hz"),
    )


def incremental_ingest(
    frames: DataFrame, output: str, max_loads: int | None = None
) -> DataFrame:
    """Update and return a table with each data frame's outcome and its first PMU's frequency.

    All raw frames are stored too, so frames that were undecodable or decoded with the wrong
    configuration are reprocessed when a Config-2 frame arrives late.
    """
    process_batch = partial(
        decode_load, decoding=DecodeSpec(DECODED, _build_decoded_rows)
    )
    return DECODED.read(load_days(frames, output, max_loads, process_batch))


def device_catalog_upsert(
    frames: DataFrame, sessions: DataFrame, output: str, max_loads: int | None = None
) -> DataFrame:
    """Upsert each PMU's latest reported settings into the ``catalog`` table, and return it.

    Recency is determined by the sessions, so a late load never restores older settings.
    """

    def upsert_batch(commit: Commit, batch_frames: DataFrame) -> None:
        entries = catalog_entries(configurations(batch_frames), sessions)
        if "catalog" in commit.store:
            entries = entries.unionByName(commit.store.read("catalog"))
        commit.replace("catalog", get_latest_catalog_entries(entries))

    return load_days(frames, output, max_loads, upsert_batch).read("catalog")
