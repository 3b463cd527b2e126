"""Compaction of the small files produced by frequent loads."""

from collections.abc import Iterable, Mapping

from phasorlake.sources.store import WritableStore

# Only partitions with an average file size below this threshold are compacted. This limits the
# bytes rewritten per file removed to roughly this size, no matter how large a partition grows.
SMALL_FILE_BYTES = 4 << 20


def compact_small_files(
    store: WritableStore,
    partitions_by_table: Mapping[str, Iterable[str]],
    min_files: int = 2,
) -> None:
    """Compact any of the given partitions that contain many small files. Rows are unchanged."""

    def needs_compaction(table: str, partition: str) -> bool:
        num_files, total_bytes = store.root.count_and_size(f"{table}/{partition}")
        return num_files >= min_files and total_bytes < num_files * SMALL_FILE_BYTES

    to_compact = {
        table: fragmented
        for table, partitions in partitions_by_table.items()
        if (
            fragmented := [
                partition
                for partition in partitions
                if needs_compaction(table, partition)
            ]
        )
    }
    if to_compact:
        with store.commit() as commit:
            for table, partitions in to_compact.items():
                commit.meanwhile(
                    commit.overwrite, table, store.read(table, partitions), partitions
                )
