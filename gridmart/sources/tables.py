"""Read and write input tables, each a Parquet file or directory named `<table>.parquet`.

For star schema tables, the input directory may also be a warehouse written by the load jobs,
so every report can run directly against it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from gridmart.operators.constraints import TableSpec
from gridmart.schema import STORED_TABLE_NAMES
from gridmart.sources import storage
from gridmart.sources.warehouse import Warehouse
from gridmart.sources.zones import overwrite_writer


def _file_name(spec: TableSpec) -> str:
    return f"{STORED_TABLE_NAMES.get(spec, spec.name)}.parquet"


def _path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{_file_name(spec)}"


def _read_from_warehouse(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame | None:
    if spec not in STORED_TABLE_NAMES:
        return None
    snapshot = Warehouse(spark, data_dir).current()
    return snapshot.read(spec) if snapshot.has(spec) else None


def has_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether the table exists in `data_dir`."""
    return storage.exists(spark, _path(data_dir, spec)) or Warehouse(
        spark, data_dir
    ).current().has(spec)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    warehouse_df = _read_from_warehouse(spark, data_dir, spec)
    return (
        warehouse_df
        if warehouse_df is not None
        else spark.read.schema(spec.ddl).parquet(_path(data_dir, spec))
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table with the schema stored in its files."""
    warehouse_df = _read_from_warehouse(spark, data_dir, spec)
    return (
        warehouse_df
        if warehouse_df is not None
        else spark.read.parquet(_path(data_dir, spec))
    )


def get_stored_types(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> list[tuple[str, str]]:
    """Return the column names and types stored in a table's files, in schema order."""
    return read_with_inferred_schema(spark, data_dir, spec).dtypes


def stream_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    # The braces make the path a glob, which is the only way a streaming source accepts a single file.
    reader = spark.readStream.schema(spec.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores new files whose modification time is over a week older than the latest file's.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{_file_name(spec)}}}"
    )


def append_table(df: DataFrame, data_dir: str, spec: TableSpec) -> None:
    """Append rows to an input table as new files in its directory."""
    spec.conform(df).write.mode("append").parquet(_path(data_dir, spec))


def overwrite_table(df: DataFrame, zone: str, spec: TableSpec) -> None:
    """Overwrite a table in `zone`, using the input table layout so that other jobs can read it."""
    overwrite_writer(spec.conform(df)).parquet(_path(zone, spec))


def next_id(
    spark: SparkSession, data_dir: str, spec: TableSpec, *id_columns: str
) -> int:
    """Return the smallest positive id greater than every value in the table's `id_columns`."""
    if not has_table(spark, data_dir, spec):
        return 1
    return (
        read_table(spark, data_dir, spec)
        .agg(greatest(*map(F.max, id_columns), lit(0)))
        .first()[0]
        + 1
    )
