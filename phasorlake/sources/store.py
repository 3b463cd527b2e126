"""Output tables that are committed together and readable by any tool at ``<root>/<table>``.

Spark's overwrite mode deletes a table or partition before its replacement is in place, so a job
that fails midway loses both. Here a commit writes its data under ``_staged``, then a marker in
``_commits``, and only then moves the data into place. A failure before the marker changes nothing;
after the marker, the next writer completes the commit. Readers do not need the marker.

Replaced data is released if the same run wrote it. Output from an earlier run is never deleted: it
is archived under ``_replaced`` for its owner. Only one job at a time may write to a store.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from phasorlake.sources.files import Folder
from phasorlake.sources.scratch import scratch_scope

# RFC 4180 quoting, UTC timestamps with microsecond precision, and strings preserved exactly.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# Null is written as an empty field and the empty string as "". The reader only distinguishes them
# if its nullValue is something else, so use a Unicode noncharacter as the sentinel.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": chr(0xFDD0)},
}

_COMMIT_MARKER_DIR = "_commits"
# A run retains its latest markers, since a reader may be about to open one of them.
_MAX_RETAINED_MARKERS = 8

# Takes a DataFrame and its partition columns, and distributes the rows across write tasks.
LayoutFunc = Callable[..., DataFrame]


def by_partition(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows for writing, so small partitions get few files and large ones many tasks."""
    return rows.hint("rebalance", *columns)


def _join_path(*segments: str) -> str:
    return "/".join(filter(None, segments))


def _load(
    store: "Store",
    rel_path: str,
    schema: StructType,
    file_format: str,
    partitions: Iterable[str] = ("",),
) -> DataFrame:
    base_path = store.folder(rel_path)
    paths = [
        f"{base_path}/{part}"
        for part in partitions
        if store.root.has(f"{rel_path}/{part}")
    ]
    if not paths:
        return store.spark.createDataFrame([], schema).limit(0)
    reader = store.spark.read.options(basePath=base_path, **_READ_OPTIONS[file_format])
    return reader.load(paths, file_format, schema).select(*schema.names)


class Store:
    """A directory of tables, with the metadata (``notes``) and ``number`` of its latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.root = spark, Folder(spark, path)
        markers = self.root.names(_COMMIT_MARKER_DIR)
        self._adopt(
            json.loads(self.root.read_text(f"{_COMMIT_MARKER_DIR}/{markers[-1]}"))
            if markers
            else {}
        )

    def _adopt(self, marker: dict) -> None:
        self._marker, self.number = marker, marker.get("number", -1)
        self.tables, self.notes = marker.get("tables", {}), marker.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def folder(self, table: str) -> str:
        """Return a table's path, for tools that read its files directly."""
        return f"{self.root.path}/{table}"

    def _schema(self, table: str) -> StructType:
        if table not in self:
            raise LookupError(
                f"nothing has been committed to {table!r} in {self.root.path} yet"
            )
        return StructType.fromJson(self.tables[table]["schema"])

    def read(self, table: str, partitions: Iterable[str] = ("",)) -> DataFrame:
        """Read a table, or only the given partition directories, using its committed schema."""
        staged = self._marker.get("moves", {}).get(table)
        rel_path = staged if staged and self.root.has(staged) else table
        return _load(
            self,
            rel_path,
            self._schema(table),
            self.tables[table]["format"],
            partitions,
        )


class Commit:
    """A pending commit. The DataFrames that its writes return are readable until it ends."""

    def __init__(self, store: Store, thread_pool: ThreadPoolExecutor) -> None:
        self.store = store
        self.number = store.number + 1
        self._helpers = thread_pool
        self.unfinished: list[Future] = []
        self.name = f"{self.number:012d}-{uuid.uuid4().hex[:8]}"
        self.tables = dict(store.tables)
        # Maps each target path, relative to the store root, to the staged directory replacing it.
        self.moves: dict[str, str] = {}
        # Maps each appended table to the staged directory that holds its new files.
        self.additions: dict[str, str] = {}
        # Maps each appended table to the partition directories that receive new files.
        self.grown: dict[str, list[str]] = {}

    def meanwhile(self, write_func: Callable, *args: Any) -> None:
        """Run a write in a background thread. Nothing else in the commit may read its output."""
        thread_target = inheritable_thread_target(self.store.spark)(write_func)
        self.unfinished.append(
            self._helpers.submit(copy_context().run, thread_target, *args)
        )

    def _stage(self, table: str, mode: str) -> str:
        existing = self.store.tables.get(table)
        if existing and existing["mode"] != mode:
            raise ValueError(f"{table!r} is kept by {existing['mode']}, not by {mode}")
        if not existing and self.store.root.has(table):
            raise FileExistsError(
                f"{self.store.folder(table)} was not written by a job"
            )
        self.tables[table] = {"mode": mode}
        return f"_staged/{self.name}/{table}"

    def _write(
        self,
        table: str,
        rows: DataFrame,
        mode: str,
        columns: Sequence[str],
        file_format: str,
    ) -> tuple[str, DataFrame]:
        staged = self._stage(table, mode)
        writer = rows.write.options(**_WRITE_OPTIONS[file_format]).partitionBy(*columns)
        writer.save(self.store.folder(staged), file_format)
        self.tables[table] |= {"format": file_format, "schema": rows.schema.jsonValue()}
        return staged, _load(self.store, staged, rows.schema, file_format)

    def _partitions(self, staged: str, depth: int) -> list[str]:
        paths, list_dir = [""], self.store.root.names
        for _ in range(depth):
            paths = [
                _join_path(path, name)
                for path in paths
                for name in list_dir(_join_path(staged, path))
            ]
        return paths

    def _made(self, staged: str) -> str:
        """Ensure a staged directory exists even if it received no rows, and return its path."""
        Folder(self.store.spark, self.store.folder(staged)).create()
        return staged

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the whole table with ``rows``, as ``parquet`` or ``csv``."""
        columns = [partition_by] if partition_by else []
        output_df = by_partition(rows, *columns) if columns else rows
        self.moves[table], written_df = self._write(
            table, output_df, "replace", columns, file_format
        )
        return written_df

    def replace_except(
        self,
        table: str,
        rows: DataFrame,
        is_excluded: Column,
        partition_by: str | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """``replace`` with the non-excluded rows in one pass. Return the included and excluded rows."""
        columns = ["left_out", *([partition_by] if partition_by else [])]
        flagged_df = rows.withColumn("left_out", is_excluded.cast("int"))
        output_df = by_partition(flagged_df, *columns) if partition_by else flagged_df
        staged, written_df = self._write(
            table, output_df, "replace", columns, "parquet"
        )
        self.tables[table]["schema"] = rows.schema.jsonValue()
        self.moves[table] = self._made(f"{staged}/left_out=0")
        included_df, excluded_df = (
            written_df.filter(col("left_out") == flag) for flag in (0, 1)
        )
        return included_df.drop("left_out"), excluded_df.drop("left_out")

    def replace_partitions(
        self, table: str, rows: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        This does not shuffle, so callers should rebalance new rows with ``by_partition``.
        """
        staged, written_df = self._write(
            table, rows, "replace_partitions", [partition_by], "parquet"
        )
        for partition in self._partitions(staged, 1):
            self.moves[f"{table}/{partition}"] = f"{staged}/{partition}"
        return written_df

    def _join(self, table: str, staged: str, partition_by: Sequence[str]) -> None:
        self.tables[table]["partition_by"] = list(partition_by)
        self.additions[table] = staged
        self.grown[table] = self._partitions(staged, len(partition_by))

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        layout_func: LayoutFunc = by_partition,
    ) -> DataFrame:
        """Append ``rows`` to the table."""
        output_df = layout_func(rows, *partition_by)
        staged, written_df = self._write(
            table, output_df, "append", partition_by, "parquet"
        )
        self._join(table, staged, partition_by)
        return written_df

    def append_except(
        self,
        table: str,
        rows: DataFrame,
        flag_col: str,
        partition_by: Sequence[str],
        layout_func: LayoutFunc = by_partition,
    ) -> tuple[DataFrame, list[str]]:
        """Append rows where ``flag_col`` is false. Return all rows and the flagged rows' partitions."""
        output_df = layout_func(rows, *partition_by)
        staged, written_df = self._write(
            table, output_df, "append", [flag_col, *partition_by], "parquet"
        )
        self.tables[table]["schema"] = rows.drop(flag_col).schema.jsonValue()
        self._join(table, self._made(f"{staged}/{flag_col}=false"), partition_by)
        return written_df, self._partitions(
            f"{staged}/{flag_col}=true", len(partition_by)
        )

    def overwrite(self, table: str, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite the given partitions of an append-mode table with ``rows``, possibly emptying them.

        Rows that the same commit appends to those partitions are still added.
        """
        staged = f"_staged/{self.name}/{table}.new"
        columns = self.store.tables[table]["partition_by"]
        by_partition(rows, *columns).write.parquet(
            self.store.folder(staged), partitionBy=columns
        )
        for partition in partitions:
            self.moves[_join_path(table, partition)] = self._made(
                _join_path(staged, partition)
            )

    def new_folder(self, name: str) -> str:
        """Return a staging path for non-table output. It will replace ``Store.folder(name)``."""
        self.moves[name] = self._stage(name, "replace")
        return self.store.folder(self.moves[name])


class WritableStore(Store):
    """A store opened by its single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._own_places: set[str] = set()
        self._own_markers: deque[str] = deque()
        self._settle()

    def _release(self, rel_path: str) -> None:
        Folder(self.spark, self.folder(rel_path)).release()

    def _is_own(self, rel_path: str) -> bool:
        """Return whether this run created the directory or one of its ancestors."""
        return bool(rel_path) and (
            rel_path in self._own_places or self._is_own(rel_path.rpartition("/")[0])
        )

    def _add(self, staged: str, target: str, depth: int) -> list[str]:
        """Merge staged files into the ``target`` directory and return the new directories."""
        if not self.root.has(target):
            self.root.move(staged, target)
            return [target]
        children = [
            (f"{staged}/{name}", f"{target}/{name}") for name in self.root.names(staged)
        ]
        if depth:
            return [
                new_dir
                for child in children
                for new_dir in self._add(*child, depth - 1)
            ]
        for child in children:
            self.root.move(*child)
        return []

    def _settle(self) -> list[str]:
        """Publish the latest commit's remaining staged data and return the directories created."""
        created_dirs = []
        for target, staged in self._marker.get("moves", {}).items():
            if not self.root.has(staged):
                continue
            if self._is_own(target):
                self._release(target)
            elif self.root.has(target):
                self.root.move(target, f"_replaced/{self._marker['name']}/{target}")
            self.root.move(staged, target)
            created_dirs.append(target)
        for table, staged in self._marker.get("additions", {}).items():
            if self.root.has(staged):
                created_dirs += self._add(
                    staged, table, len(self.tables[table]["partition_by"])
                )
        return created_dirs

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Open a commit whose writes and ``notes`` take effect together if the block succeeds."""
        pending = Commit(self, thread_pool := ThreadPoolExecutor())
        try:
            with scratch_scope(self.spark), thread_pool:
                yield pending
                for future in pending.unfinished:
                    future.result()
        except BaseException:
            self._release(f"_staged/{pending.name}")
            raise
        fields = "number", "name", "tables", "moves", "additions"
        marker = {name: getattr(pending, name) for name in fields}
        marker["notes"] = self.notes | notes
        self.root.create_text(
            f"{_COMMIT_MARKER_DIR}/{pending.name}", json.dumps(marker)
        )
        self._adopt(marker)
        self._own_places |= {path for path in self._settle() if not self._is_own(path)}
        for partition in pending.moves.keys() - self.tables:
            if not self.root.names(partition):
                self._release(partition)
        self._release(f"_staged/{pending.name}")
        self._own_markers.append(pending.name)
        if len(self._own_markers) > _MAX_RETAINED_MARKERS:
            self._release(f"{_COMMIT_MARKER_DIR}/{self._own_markers.popleft()}")


def overwrite_table(
    rows: DataFrame, output: str, table: str, **write_options: str
) -> DataFrame:
    """Overwrite one table in the store at ``output`` and read it back."""
    store = WritableStore(rows.sparkSession, output)
    with store.commit() as commit:
        commit.replace(table, rows, **write_options)
    return store.read(table)
