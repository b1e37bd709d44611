"""Lossless reads and writes of CSV files with headers for the staging and clean zones."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridmart.runtime import BackgroundActions, materialize, run_concurrently
from gridmart.sources.zones import overwrite_writer

log = logging.getLogger(__name__)

# RFC 4180 quoting. Spark's defaults would trim whitespace, corrupt backslashes and carriage returns, and
# truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so cap their size to bound the input of each read task.
_ROWS_PER_FILE = 1_000_000
# With this as `nullValue`, an unquoted empty field still reads as null but `""` stays an empty string.
_NULL_SENTINEL = chr(0xFFFE) + chr(0xFFFF)


def write_csv(df: DataFrame, folder: str, split_by: Sequence[str] = ()) -> None:
    """Overwrite `folder` with `df` as CSV, partitioned by the `split_by` columns."""
    overwrite_writer(df).partitionBy(*split_by).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, ddl: str, empty_as_null: bool = False
) -> DataFrame:
    """Read the output of `write_csv`. A header or value that does not match the schema fails the job."""
    null_value = "" if empty_as_null else _NULL_SENTINEL
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": null_value,
    }
    return spark.read.schema(ddl).options(**options).csv(folder)


def hand_over(df: DataFrame, folder: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as CSV and read it back, truncating the lineage for downstream steps."""
    write_csv(df, folder, split_by)
    ddl = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
    return read_csv(df.sparkSession, folder, ddl).select(*df.columns)


def report_rejects(rejects: DataFrame, folder: str, what: str) -> None:
    """Write the rejected rows and log a warning if there are any."""
    if reject_count := hand_over(rejects, folder).count():
        log.warning("%d %s; see %s", reject_count, what, folder)


def stage_extract(
    rows: DataFrame,
    folder: str,
    rejects: DataFrame,
    rejects_folder: str,
    what: str,
    split_by: Sequence[str] = (),
    exports: BackgroundActions | None = None,
) -> DataFrame:
    """Stage the extracted rows with `hand_over` and report the rejects concurrently.

    If `exports` is given, write the files in the background and return a typed checkpoint instead.
    """
    write_rejects = partial(report_rejects, rejects, rejects_folder, what)
    if exports:
        exports.start(write_rejects)
        return export(rows, folder, exports, split_by)
    actions = {
        "rows": partial(hand_over, rows, folder, split_by),
        "rejects": write_rejects,
    }
    return run_concurrently(rows.sparkSession, actions)["rows"]


def export(
    df: DataFrame, folder: str, exports: BackgroundActions, split_by: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint `df`, start writing it as CSV in the background, and return the checkpoint."""
    df = materialize(df)
    exports.start(partial(write_csv, df, folder, split_by))
    return df


def read_external_csv(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read CSV files with headers written by another tool. Mismatched headers fail rather than misalign columns."""
    options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "enforceSchema": False,
        "inferSchema": infer_types,
    }
    return spark.read.options(**options).csv(path)
