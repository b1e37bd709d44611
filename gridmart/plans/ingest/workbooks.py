"""Stage indicator workbooks in both layouts and convert them to CSV."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from gridmart.functions.delimited import csv_line
from gridmart.functions.periods import Calendar
from gridmart.functions.text import as_number
from gridmart.model import CALENDAR
from gridmart.operators.dedup import keep_first
from gridmart.runtime import materialize
from gridmart.schema import ECONOMIES, WORKBOOK_FILES
from gridmart.sources.csv_zone import report_rejects, stage_extract
from gridmart.sources.grids import (
    find_economy_columns,
    melt_rows,
    row_label,
    with_header,
)
from gridmart.sources.tables import read_table
from gridmart.sources.text_files import read_text_files, write_text_files
from gridmart.sources.workbooks import FILE_ROW, read_sheet_rows
from gridmart.sources.zones import claim_zone

PERIOD_ROWS = "period_rows"
COUNTRY_ROWS = "country_rows"
# Sheet to read for each layout. Falls back to the first sheet if missing or unspecified.
_PREFERRED_SHEET = {PERIOD_ROWS: "monthly", COUNTRY_ROWS: None}
# Maximum number of non-null cells in a preamble row. The header is the first row with more.
_PREAMBLE_CELLS = 5


def read_layout(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Read one layout's sheet rows, materialized so workbooks are unzipped once for the header, body and report."""
    files = read_table(spark, data_dir, WORKBOOK_FILES).where(col("layout") == layout)
    return materialize(read_sheet_rows(files, _PREFERRED_SHEET[layout]))


def unreadable_files(rows: DataFrame) -> DataFrame:
    """Return the workbooks in `rows` that could not be read, with the reason in `problem`."""
    return rows.where(isnotnull("problem")).select("file_id", "indicator", "problem")


def _country_columns(rows: DataFrame, economies: DataFrame) -> DataFrame:
    return find_economy_columns(rows.where(col("sheet_row") == 1), economies)


def _period_rows(rows: DataFrame, calendar: Calendar) -> DataFrame:
    """Return rows below the header that have a label containing a calendar year and at least one other cell."""
    data_rows = rows.where(
        (col("sheet_row") > 1)
        & calendar.mentioned_in(row_label())
        & (size("cells") > 1)
    )
    return data_rows.select(
        "file_id",
        "indicator",
        "pieces",
        "sheet_row",
        row_label().alias("period_raw"),
        "cells",
    )


def _period_row_cells(
    rows: DataFrame, economies: DataFrame, calendar: Calendar
) -> DataFrame:
    cells = melt_rows(
        _period_rows(rows, calendar), "sheet_row", _country_columns(rows, economies)
    )
    return cells.where(isnotnull("cell")).select(
        "file_id",
        "indicator",
        "sheet_row",
        (col("position") + 1).alias("sheet_column"),
        "period_raw",
        col("country_name").alias("country"),
        col("cell").alias("value"),
    )


def _country_row_cells(
    rows: DataFrame, economies: DataFrame, calendar: Calendar
) -> DataFrame:
    has_label = coalesce(row_label(), get("cells", 1)).isNotNull()
    header_candidates = rows.where(
        has_label & (size(array_compact("cells")) > _PREAMBLE_CELLS)
    ).select(
        "file_id",
        "pieces",
        col("sheet_row").alias("header_row"),
        col("cells").alias("labels"),
    )
    country_names = economies.select(col("country_name").alias("country"))
    country_rows = rows.withColumn("country", row_label()).join(
        country_names, "country", "left_semi"
    )
    return (
        with_header(
            country_rows,
            "sheet_row",
            keep_first(header_candidates, ["file_id"], ["header_row"]),
        )
        .where(col("sheet_row") > col("header_row"))
        .select("*", posexplode("labels").alias("position", "period_raw"))
        .where((col("position") > 0) & calendar.mentioned_in("period_raw"))
        .select(
            "file_id",
            "indicator",
            "sheet_row",
            (col("position") + 1).alias("sheet_column"),
            "period_raw",
            "country",
            get("cells", col("position")).alias("value"),
        )
    )


# Per-layout readers that unpivot sheet rows into cells for the listed economies and calendar, with raw text in `value`.
CELL_READERS = {PERIOD_ROWS: _period_row_cells, COUNTRY_ROWS: _country_row_cells}


def _extract_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    calendar: Calendar,
    layout: str,
) -> DataFrame:
    """Stage one layout's values partitioned by indicator, and report unreadable files in a sibling folder."""
    rows = read_layout(spark, data_dir, layout)
    staging_dir = claim_zone(spark, out_dir, "staging")
    cells = CELL_READERS[layout](rows, read_table(spark, data_dir, ECONOMIES), calendar)
    return stage_extract(
        cells.withColumn("value", as_number("value")),
        f"{staging_dir}/{layout}_workbooks",
        rejects=unreadable_files(rows),
        rejects_folder=f"{staging_dir}/unreadable_{layout}_workbooks",
        what="workbooks are unreadable",
        split_by=["indicator"],
    )


def extract_period_row_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Stage workbooks with period rows and country columns, as one row per non-blank cell of a listed country."""
    return _extract_layout(spark, data_dir, out_dir, calendar, PERIOD_ROWS).drop(
        "sheet_column"
    )


def extract_country_row_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Stage workbooks with country rows below a preamble, as one row per listed country and period column."""
    return _extract_layout(spark, data_dir, out_dir, calendar, COUNTRY_ROWS)


def read_converted_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read and materialize `file_id`, `indicator` and `content` of the files written by `convert_workbooks_to_csv`."""
    folder = f"{claim_zone(spark, out_dir, 'converted')}/workbooks"
    return materialize(
        read_text_files(spark, folder, "indicator string, file_id bigint")
    )


def _format_wide_csv_line(
    label: Column, get_field: Callable[[Column], Column]
) -> Column:
    """Build a CSV line from the label and one field for each of the file's selected columns."""
    return csv_line(array_prepend(transform("columns", get_field), label)).alias("line")


def convert_workbooks_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Convert each readable period-row workbook to a wide CSV of its listed countries and return a per-file report.

    Each workbook produces a single file under `<out_dir>/converted/workbooks/indicator=<name>/file_id=<id>`,
    and an indicator's folder can be passed directly to `land_indicator_files`. Columns differ between files,
    so the lines are built as text, which lets Spark write all files in one job.
    """
    rows = read_layout(spark, data_dir, PERIOD_ROWS)
    economies = read_table(spark, data_dir, ECONOMIES)
    files = materialize(
        rows.where(col("sheet_row") == FILE_ROW)
        .join(_country_columns(rows, economies), "file_id", "left")
        .select(
            "file_id",
            "indicator",
            "sheet",
            coalesce("columns", array()).alias("columns"),
        )
    )
    is_readable = isnotnull("sheet")
    data_rows = _period_rows(rows, calendar).drop("indicator")
    partition_cols = ["indicator", "file_id"]

    header_lines = files.where(is_readable).select(
        *partition_cols,
        lit(1).alias("sheet_row"),
        _format_wide_csv_line(lit("period_raw"), lambda column: column["country_name"]),
    )
    data_lines = data_rows.join(files.hint("merge"), "file_id").select(
        *partition_cols,
        "sheet_row",
        _format_wide_csv_line(
            col("period_raw"), lambda column: get("cells", column["position"])
        ),
    )
    converted_dir = claim_zone(spark, out_dir, "converted")
    write_text_files(
        header_lines.unionByName(data_lines),
        f"{converted_dir}/workbooks",
        partition_cols,
        "sheet_row",
    )
    report_rejects(
        unreadable_files(rows),
        f"{converted_dir}/unreadable_workbooks",
        "workbooks are unreadable",
    )

    file_stats = data_rows.groupBy("file_id").agg(
        count("*").alias("rows"),
        min_by("period_raw", "sheet_row").alias("first_label"),
        max_by("period_raw", "sheet_row").alias("last_label"),
    )
    countries_found = when(is_readable, size("columns").cast("bigint"))
    return files.join(file_stats, "file_id", "left").select(
        "file_id",
        when(is_readable, "converted").otherwise("unreadable").alias("status"),
        "sheet",
        when(is_readable, zeroifnull("rows")).alias("row_count"),
        countries_found.alias("countries_found"),
        (economies.agg(count("*")).scalar() - countries_found).alias(
            "countries_absent"
        ),
        "first_label",
        "last_label",
    )
