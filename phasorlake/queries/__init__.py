"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory stores each input table as ``<table>.parquet``. Binary values are returned as
uppercase hex. Queries that write tables or run a stream use a new directory under
``spark.checkpoint.dir`` and return the output read back from it; call the jobs directly to choose
the location.

Where a query can be expressed in SQL, ``sql/<query>.sql`` provides a DuckDB reference
implementation that is independent of the Spark plan. The tests compare the two.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from phasorlake.queries import configs, frames, grid, loads, records, streams

_SQL_DIR = Path(__file__).parent / "sql"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (
            frames,
            configs,
            records,
            loads,
            streams,
            grid,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def queries_with_sql() -> list[str]:
    """Return the names of the queries supported by ``equivalent_sql``."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def equivalent_sql(query_name: str) -> str:
    """Build one SQL statement over the input tables that returns the same rows as the named query.

    Any relations it references from ``sql/terms`` are prepended as CTEs.
    """
    cte_definitions = {
        path.stem: path.read_text() for path in (_SQL_DIR / "terms").glob("*.sql")
    }
    required_ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in cte_definitions and name not in required_ctes:
                collect_ctes(cte_definitions[name])
                required_ctes[name] = (
                    f"{name} AS MATERIALIZED (\n{cte_definitions[name]})"
                )

    query_sql = (_SQL_DIR / f"{query_name}.sql").read_text()
    collect_ctes(query_sql)
    return "WITH {}\nSELECT * FROM result".format(
        ",\n".join([*required_ctes.values(), f"result AS (\n{query_sql})"])
    )
