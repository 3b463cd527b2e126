"""Shared test helpers: table builders, result assertions and naive reference implementations."""

import io
import math
from binascii import crc_hqx
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phasorlake import schemas
from phasorlake.queries import equivalent_sql


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Timestamps are given in microseconds."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def land(folder: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write the rows to a new Parquet part file in ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"part-{len(list(folder.iterdir())):03d}.parquet",
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _extract_floats(value: object, floats: list[float]) -> object:
    """Replace floats with placeholders and append them to ``floats`` for approximate comparison."""
    if isinstance(value, float):
        floats.append(value)
        return "float"
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return [_extract_floats(item, floats) for item in value]
    return value


def assert_same_rows(
    actual: DataFrame | pa.Table | list,
    expected: DataFrame | pa.Table | list,
    tolerance: float = 0,
) -> None:
    """Assert that rows match in any order, with a relative or absolute tolerance for floats."""
    normalised = []
    for result in (actual, expected):
        rows = result if isinstance(result, list) else collect_rows(result)
        normalised.append(
            sorted((repr(_extract_floats(row, floats := [])), floats) for row in rows)
        )
    for (row_repr, floats), (expected_repr, expected_floats) in zip(*normalised):
        assert row_repr == expected_repr
        for x, y in zip(floats, expected_floats):
            is_close = math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance)
            assert is_close or math.isnan(x) and math.isnan(y), (
                row_repr,
                floats,
                expected_floats,
            )
    assert len(normalised[0]) == len(normalised[1])


def reference_runs(chunks: Iterable[Sequence]) -> Iterator[tuple[str, int, bytes]]:
    """Reassemble chunks byte by byte and yield (stream ID, start offset, data) per contiguous run."""
    streams = defaultdict(dict)
    for stream_id, start_offset, payload, *_ in sorted(chunks):
        for offset, byte in enumerate(payload, start_offset):
            streams[stream_id].setdefault(offset, byte)
    for stream_id, bytes_by_offset in streams.items():
        for _, run in groupby(
            enumerate(sorted(bytes_by_offset)), lambda pair: pair[1] - pair[0]
        ):
            offsets = [offset for _, offset in run]
            yield stream_id, offsets[0], bytes(
                bytes_by_offset[offset] for offset in offsets
            )


def reference_split_frames(
    chunks: Iterable[Sequence],
) -> list[tuple[str, int, bool, bytes]]:
    """Compute the expected output of ``split_frames`` with a sequential scan.

    At each position, consume an intact frame if one starts there; otherwise advance one byte.
    """
    rows = []
    for stream_id, run_offset, data in reference_runs(chunks):
        position, spans = 0, []
        while position < len(data):
            size = int.from_bytes(data[position + 2 : position + 4])
            is_candidate = data[position] == 0xAA and 16 <= size <= len(data) - position
            if is_candidate and crc_hqx(data[position : position + size], 0xFFFF) == 0:
                spans.append([position, position + size, True])
            elif spans and not spans[-1][2] and position - spans[-1][0] < 65_535:
                spans[-1][1] += 1
            else:
                spans.append([position, position + 1, False])
            position = spans[-1][1]
        rows += [
            (stream_id, run_offset + start, intact, data[start:end])
            for start, end, intact in spans
        ]
    return rows


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> list[set]:
    """Find the connected components of a graph using breadth-first search."""
    adjacency = defaultdict(set)
    unvisited = set(nodes)
    components = []
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


def run_reference_sql(query_name: str, **tables: Iterable[Sequence]) -> list[tuple]:
    """Run a query's equivalent SQL in DuckDB on the given tables; omitted tables are empty."""
    with duckdb.connect() as connection:
        for table_name in schemas.TABLE_SCHEMAS:
            connection.register(
                table_name, make_arrow_table(table_name, tables.get(table_name, []))
            )
        return collect_rows(connection.sql(equivalent_sql(query_name)).to_arrow_table())


def reference_frame_rows(chunks: Iterable[Sequence]) -> list[tuple]:
    """Return the intact frames from ``reference_split_frames`` as rows of the frames table."""
    return [
        (stream_id, seq, data, 0)
        for stream_id, seq, intact, data in reference_split_frames(chunks)
        if intact
    ]


def all_finite(*numbers: float | None) -> bool:
    return all(number is not None and math.isfinite(number) for number in numbers)


def reference_samples(readings: DataFrame) -> dict[int, dict[int, float]]:
    """Return each PMU's finite frequencies with valid STAT flags, keyed and sorted by timestamp."""
    series = defaultdict(dict)
    for pmu_id, time, _, stat, freq_hz, *_ in sorted(
        collect_rows(readings), key=lambda row: row[1]
    ):
        if stat is not None and not stat & 0xE000 and all_finite(freq_hz):
            series[pmu_id][time] = freq_hz
    return series


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]
