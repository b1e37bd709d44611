"""Shared test helpers for input folders, DuckDB and result comparison."""

import io
import math
import os
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridmart import schema
from gridmart.crosscheck import duckdb_sql
from gridmart.operators.constraints import TableSpec
from gridmart.runtime import SHARED_FOLDER_SETTING, build_session

INPUT_TABLES = {
    schema.STORED_TABLE_NAMES.get(spec, spec.name): spec
    for spec in (
        schema.API_PAGES,
        schema.INDICATOR_FILES,
        schema.WORKBOOK_FILES,
        schema.RETAIL_RECORDS,
        schema.GENERATION_RECORDS,
        schema.INDICATOR_RECORDS,
        schema.ECONOMIES,
        schema.FUEL_CODES,
        *schema.STORED_TABLE_NAMES,
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STDOUT_LOCK = threading.Lock()
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from row dictionaries, filling missing columns with nulls."""
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    assert set(tables) <= set(INPUT_TABLES)
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(spec, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def link_input_tables(data_dir: str, table_names: Iterable[str], folder: Path) -> str:
    """Symlink the named tables from `data_dir` into `folder` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in table_names:
        (folder / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and comparing floats within a tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns, types and rows as its DuckDB reference query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(duckdb_sql(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(result_df, expected.fetchall())


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def local_session(shared_folder: Path) -> SparkSession:
    """Create a small local session that checkpoints to `shared_folder` unless one is already configured."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get(SHARED_FOLDER_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(shared_folder))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
