"""Land raw data from the live API and from source files in the input tables.

These are the only jobs that write to the input directory. They are append-only and assign monotonically
increasing IDs, because downstream steps use IDs as the ingestion order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, monotonically_increasing_id

from gridmart.functions.periods import Calendar, utc_now
from gridmart.model import CALENDAR, FUELS, INDICATORS
from gridmart.operators.columns import standardize_columns
from gridmart.operators.constraints import TableSpec, require_valid
from gridmart.operators.ordering import number_rows
from gridmart.operators.reshape import union_by_name
from gridmart.plans.ingest.pages import fetch_service_pages
from gridmart.plans.ingest.workbooks import COUNTRY_ROWS, PERIOD_ROWS
from gridmart.runtime import create_local_relation, materialize
from gridmart.schema import (
    API_PAGES,
    ECONOMIES,
    FUEL_CODES,
    GENERATION_RECORDS,
    INDICATOR_FILES,
    RETAIL_RECORDS,
    WORKBOOK_FILES,
)
from gridmart.sources.csv_zone import read_external_csv
from gridmart.sources.pages import GENERATION, RETAIL
from gridmart.sources.service import Service
from gridmart.sources.tables import append_table, has_table, next_id, read_table

_EXPORTS = {
    RETAIL.name: (RETAIL, RETAIL_RECORDS),
    GENERATION.name: (GENERATION, GENERATION_RECORDS),
}

# Seed economies for a new input directory: code, name, region and income group.
DEFAULT_ECONOMIES = (
    ("US", "United States", "North America", "High"),
    ("CN", "China", "Asia Pacific", "Upper-Middle"),
    ("DE", "Germany", "Europe", "High"),
    ("JP", "Japan", "Asia Pacific", "High"),
    ("IN", "India", "Asia Pacific", "Lower-Middle"),
    ("GB", "United Kingdom", "Europe", "High"),
    ("FR", "France", "Europe", "High"),
    ("BR", "Brazil", "South America", "Upper-Middle"),
)


def _require_known(label: str, values: set[str], allowed: set[str]) -> None:
    if not values or values - allowed:
        raise ValueError(
            f"{label} must be among {sorted(allowed)}, not {sorted(values)}"
        )


def _read_files_with_ids(
    spark: SparkSession, data_dir: str, table: TableSpec, paths: Mapping[str, str]
) -> DataFrame:
    """Read one row per file on the executors and assign `file_id`. Fails if a path or glob matches nothing."""
    _require_known("indicators", set(paths), set(INDICATORS))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = union_by_name(
        reader.load(path).select(
            "*", "_metadata.file_name", lit(name).alias("indicator")
        )
        for name, path in paths.items()
    )
    return number_rows(
        files,
        ["modificationTime", "path"],
        "file_id",
        next_id(spark, data_dir, table, "file_id"),
    )


def land_lists(
    spark: SparkSession, data_dir: str, economies_csv: str | None = None
) -> DataFrame:
    """Seed the fuel and economy reference tables if they do not exist, and return the economies.

    Economies come from `economies_csv`, whose header must match the table schema, or from `DEFAULT_ECONOMIES`.
    """
    if economies_csv:
        economies = standardize_columns(
            read_external_csv(spark, economies_csv), {}, list(ECONOMIES.columns)
        )
    else:
        economies = create_local_relation(spark, DEFAULT_ECONOMIES, ECONOMIES.ddl)
    reference_tables = {
        ECONOMIES: economies,
        FUEL_CODES: create_local_relation(spark, FUELS, FUEL_CODES.ddl),
    }
    missing_tables = {
        spec: df
        for spec, df in reference_tables.items()
        if not has_table(spark, data_dir, spec)
    }
    require_valid(spark, missing_tables)
    for spec, df in missing_tables.items():
        append_table(df, data_dir, spec)
    return read_table(spark, data_dir, ECONOMIES)


def land_indicator_files(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str]
) -> DataFrame:
    """Land wide CSV files. `paths` maps each indicator to a file, directory or glob."""
    files = _read_files_with_ids(spark, data_dir, INDICATOR_FILES, paths)
    text = make_valid_utf8(col("content").cast("string"))
    append_table(files.withColumn("content", text), data_dir, INDICATOR_FILES)
    return files.select("file_id", "indicator", "file_name")


def land_workbooks(
    spark: SparkSession,
    data_dir: str,
    paths: Mapping[str, str],
    layout: str = PERIOD_ROWS,
) -> DataFrame:
    """Land `.xlsx` workbooks that share a layout. `paths` maps each indicator to a file, directory or glob."""
    _require_known("the layout", {layout}, {PERIOD_ROWS, COUNTRY_ROWS})
    files = _read_files_with_ids(spark, data_dir, WORKBOOK_FILES, paths)
    append_table(files.withColumn("layout", lit(layout)), data_dir, WORKBOOK_FILES)
    return files.select("file_id", "indicator", "file_name")


def land_service_pages(
    spark: SparkSession,
    data_dir: str,
    service: Service | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Fetch and land live API pages for every configured economy. Nothing is landed if any request fails."""
    first_id = next_id(spark, data_dir, API_PAGES, "page_id", "request_id")
    pages = fetch_service_pages(spark, data_dir, service, calendar, first_id)
    append_table(pages, data_dir, API_PAGES)
    return pages.drop("body")


def land_service_export(
    spark: SparkSession, data_dir: str, route: str, path: str
) -> DataFrame:
    """Land a route's CSV exports as staged records in file order. Headers must use the API field names."""
    _require_known("the route", {route}, set(_EXPORTS))
    source, table = _EXPORTS[route]
    lines = read_external_csv(spark, path).select(
        "*",
        col("_metadata.file_path").alias("_file"),
        monotonically_increasing_id().alias("_line"),
    )
    order_cols = ["_file", "_line"]
    standardized = materialize(
        standardize_columns(
            lines, source.fields, [*order_cols, *source.fields.values()]
        )
    )
    first_id = next_id(spark, data_dir, table, "record_id")
    records = table.conform(
        number_rows(
            standardized.withColumn("extracted_at", utc_now()),
            order_cols,
            "record_id",
            first_id,
        )
    )
    append_table(records, data_dir, table)
    return records
