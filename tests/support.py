"""Helpers for building small tables and comparing results with DuckDB."""

import importlib.util
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelwise.models import neighbour_lists
from reelwise.operators import deviations, hubs, joins, products, random_walk, tiles
from reelwise.plans.index import all_queries
from reelwise.sources import storage
from reelwise.sources.tables import SCHEMAS
from reelwise.sources.versioned import VersionedTable
from reelwise.workspace import get_shared_folder

QUERIES = all_queries()
TOLERANCE = 1e-8

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for the named query, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


def submit_all(func: Callable, inputs: Iterable) -> dict[object, Future]:
    """Run ``func`` on each input in a thread pool and return the futures, keyed by input.

    Small Spark jobs finish much faster when run concurrently.
    """
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in inputs}


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run the named queries concurrently and return futures holding their Arrow tables."""
    return submit_all(lambda name: QUERIES[name](spark, data_dir).toArrow(), names)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the code paths for large, skewed tables: disable broadcasts and lower thresholds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEY_SAMPLE_FRACTION", 1.0)
        patch.setattr(tiles, "TILE_ROWS", 16)
        patch.setattr(hubs, "MIN_HUB_VECTORS", 40)
        patch.setattr(products, "MAX_ENTRIES_IN_ONE_TASK", 20)
        patch.setattr(products, "MAX_TERMS_IN_ONE_TASK", 100)
        patch.setattr(products, "MAX_ENTRIES_IN_ONE_ROW", 8)
        patch.setattr(neighbour_lists, "MAX_TERMS_IN_ONE_TASK", 100)
        patch.setattr(deviations, "MANY_RATERS", 20)
        patch.setattr(neighbour_lists, "CATCH_ALL_MIN_MOVIES", 20)
        patch.setattr(random_walk, "WALKS_PER_ROW", 2)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def compiling(spark: SparkSession) -> Iterator[None]:
    """Temporarily re-enable code generation to match production."""
    settings = {
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.codegen.factoryMode": "FALLBACK",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to force the code paths for large, unskewed tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return its total uncompressed shuffle size in bytes."""
    return _sum_shuffle_metric(df, "dataSize")


def count_shuffle_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Execute ``df`` and return the column names of each non-empty shuffle."""
    return [
        set(exchange.schema().fieldNames())
        for exchange in _iter_exchanges(df)
        if exchange.metrics().apply("shuffleRecordsWritten").value()
    ]


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    return sum(
        exchange.metrics().apply(metric).value() for exchange in _iter_exchanges(df)
    )


def _iter_exchanges(df: DataFrame) -> Iterator:
    df.collect()
    plans = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while plans:
        plan = plans.pop()
        name, children = plan.nodeName(), plan.children()
        if name == "Exchange":
            yield plan
        plans += [plan.plan()] if name.endswith("QueryStage") else []
        plans += [children.apply(i) for i in range(children.size())]


@contextmanager
def noting_stored_tables() -> Iterator[list[tuple[str, DataFrame]]]:
    """Record the name and DataFrame of each intermediate table written within the block."""
    original_write = DataFrameWriter.parquet
    written_tables = []

    def write_and_record(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        # Build the physical plan now so that later measurements reflect the current config.
        writer._df._jdf.queryExecution().executedPlan()
        written_tables.append((Path(path).name.rpartition("-")[0], writer._df))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield written_tables


def list_scratch_folders(spark: SparkSession, prefix: str) -> set[str]:
    """Return the names of existing scratch folders that start with ``prefix``."""
    names = storage.list_names(spark, f"{get_shared_folder(spark)}/reelwise")
    return {name for name in names if name.startswith(prefix)}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(*table_paths: str) -> Iterator[None]:
    """Simulate a mid-write failure for any table whose path ends with one of ``table_paths``."""
    original_write = VersionedTable._write

    def write_or_fail(table: VersionedTable, *args) -> None:
        original_write(table, *args)
        if table.path.endswith(table_paths):
            max(Path(table.path).rglob("_SUCCESS")).unlink()
            raise Stopped(table.path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "_write", write_or_fail)
        yield


def _to_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    fields = [field.split() for field in ddl.split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so no Python worker is needed."""
    return spark.createDataFrame(_to_arrow_table(rows, ddl))


def write_rows(path: Path, table: str, rows: list[tuple]) -> str:
    """Write a Parquet file with the schema of ``table``. Short rows are padded with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), path)
    return str(path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(rows_of(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as the query's reference SQL."""
    expected = run_sql(data_dir, get_reference_sql(name))
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
