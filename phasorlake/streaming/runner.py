"""Write a stream to a store with one commit per micro-batch."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from phasorlake.jobs.upkeep import compact_small_files
from phasorlake.sources.files import Folder
from phasorlake.sources.scratch import new_scratch_path
from phasorlake.sources.store import Commit, WritableStore

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, Any]
TRIGGER_EVERY_SECOND: Trigger = {"processingTime": "1 second"}
TRIGGER_AVAILABLE_NOW: Trigger = {"availableNow": True}

# User callback that receives each batch's rows and ID. The batch is redelivered after a failure. A
# row with ``retracted`` set retracts a row from an earlier batch that late data has invalidated.
Sink = Callable[[DataFrame, int], None]

# Compaction interval in batches. Partitions that reach half this many small files are compacted.
MERGE_EVERY = 32


def start_exactly_once_query(
    stream: DataFrame,
    process_batch: Callable[[Commit, DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_SECOND,
    sink: Sink | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each batch to the store at ``output`` exactly once, using ``process_batch``.

    The batch ID is committed with the rows, so a batch that Spark replays after a restart is
    detected. ``sink`` receives the result of ``process_batch`` before the commit.
    """
    store = WritableStore(stream.sparkSession, output)
    checkpoint = Folder(stream.sparkSession, checkpoint).path
    if store.notes.get("checkpoint", checkpoint) != checkpoint:
        raise ValueError(
            f"{output} was written with the checkpoint {store.notes['checkpoint']}"
        )

    appended_partitions: dict[str, set[str]] = defaultdict(set)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.notes.get("batch_id", -1)
        if batch_id < last_committed_id:
            raise ValueError(
                f"the checkpoint {checkpoint} is older than the tables in {output}"
            )
        if batch_id == last_committed_id:
            # Stateful operators only update their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id=batch_id, checkpoint=checkpoint) as commit:
            result_df = process_batch(commit, batch_df)
            if sink:
                sink(result_df, batch_id)
        for table, partitions in commit.grown.items():
            appended_partitions[table].update(partitions)
        if (batch_id + 1) % MERGE_EVERY == 0:
            compact_small_files(store, appended_partitions, MERGE_EVERY // 2)
            appended_partitions.clear()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(commit_batch).start()


def run_available_now(job: Callable[..., StreamingQuery], *inputs: DataFrame) -> str:
    """Run a streaming job on all available input in a new directory and return its output path."""
    scratch_dir = new_scratch_path(inputs[0].sparkSession, job.__name__)
    job(
        *inputs,
        f"{scratch_dir}/output",
        f"{scratch_dir}/checkpoint",
        TRIGGER_AVAILABLE_NOW,
    ).awaitTermination()
    return f"{scratch_dir}/output"
