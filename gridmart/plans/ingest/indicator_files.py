"""Stage wide indicator CSV files in long format. Country columns may differ between files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    get,
    greatest,
    lit,
    nullif,
    octet_length,
    posexplode,
    size,
    transform,
    trim,
    when,
    zeroifnull,
)

from gridmart.functions.delimited import (
    csv_fields,
    csv_lines,
    first_csv_field,
    first_csv_line,
)
from gridmart.functions.periods import (
    MONTHLY_LABEL,
    YEAR_LABEL,
    Calendar,
    parse_month_label,
)
from gridmart.functions.text import as_number
from gridmart.model import CALENDAR, INDICATORS
from gridmart.operators.columns import parse_and_filter
from gridmart.runtime import BackgroundActions
from gridmart.schema import ECONOMIES, INDICATOR_FILES
from gridmart.sources.csv_zone import stage_extract
from gridmart.sources.grids import find_economy_columns, melt_rows
from gridmart.sources.tables import read_table
from gridmart.sources.zones import claim_zone

# Sort keys that define the ingestion order of staged file lines.
LINE_ORDER = ("file_id", "line_no")

_BYTES_PER_CHUNK = 250_000


class MissingIndicatorError(FileNotFoundError):
    """Raised when a required indicator has no input file."""


def require_all_indicators(files: DataFrame) -> None:
    """Raise `MissingIndicatorError` if an indicator has no file, since a partial load would erase its values."""
    counts = files.agg(
        *(count_if(col("indicator") == name) for name in INDICATORS)
    ).first()
    if missing := [name for name, count in zip(INDICATORS, counts) if not count]:
        raise MissingIndicatorError(f"no file for {', '.join(missing)}")


def _chunk_count() -> Column:
    return ((octet_length("content") / _BYTES_PER_CHUNK).cast("int") + 1).alias(
        "pieces"
    )


def _parse_data_lines(files: DataFrame) -> DataFrame:
    """Parse each file's lines into `label` and `cells`, skipping the header."""
    with_chunk_count = files.select("*", _chunk_count())
    lines = with_chunk_count.select(
        "file_id",
        "indicator",
        "pieces",
        posexplode(csv_lines("content")).alias("line_no", "line"),
    )
    return lines.where(col("line_no") > 0).select(
        *LINE_ORDER,
        "indicator",
        "pieces",
        first_csv_field("line").alias("label"),
        csv_fields("line").alias("cells"),
    )


def _parse_period() -> Column:
    return parse_month_label("label", (MONTHLY_LABEL, YEAR_LABEL))


def _rejected_lines(files: DataFrame) -> DataFrame:
    return (
        _parse_data_lines(files)
        .where(_parse_period().isNull())
        .select(*LINE_ORDER, "indicator", "label")
    )


def stage_files(
    files: DataFrame,
    economies: DataFrame,
    staging: str,
    calendar: Calendar = CALENDAR,
    exports: BackgroundActions | None = None,
) -> DataFrame:
    """Stage and return one row per line and known country, limited to the calendar range.

    Rows are written to `<staging>/indicators`, partitioned by indicator. Lines whose label is neither
    a month nor a year are reported in `<staging>/rejected_indicator_lines`.
    """
    names = transform(csv_fields("header"), lambda name: trim(name))
    headers = files.withColumn("header", first_csv_line("content")).select(
        "file_id", _chunk_count(), names.alias("cells")
    )
    lines = parse_and_filter(_parse_data_lines(files), "period", _parse_period()).where(
        calendar.contains()
    )
    records = melt_rows(
        lines, "line_no", find_economy_columns(headers, economies)
    ).select(
        *LINE_ORDER,
        "indicator",
        "period",
        "country_code",
        "country_name",
        as_number("cell").alias("value"),
    )
    return stage_extract(
        records,
        f"{staging}/indicators",
        rejects=_rejected_lines(files),
        rejects_folder=f"{staging}/rejected_indicator_lines",
        what="indicator lines have a label that is no month or year",
        split_by=["indicator"],
        exports=exports,
    )


def stage_indicator_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Unpivot and stage landed CSV files as rows of period, economy and value. Empty cells become null."""
    files = read_table(spark, data_dir, INDICATOR_FILES)
    economies = read_table(spark, data_dir, ECONOMIES)
    require_all_indicators(files)
    return stage_files(
        files, economies, claim_zone(spark, out_dir, "staging"), calendar
    )


def rejected_indicator_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed CSV lines that staging rejects for an invalid period label."""
    return _rejected_lines(read_table(spark, data_dir, INDICATOR_FILES))


def indicator_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, shape, and first and last label of each landed CSV file, without a shuffle."""
    row_count = greatest(size("lines") - 1, lit(0))
    files = read_table(spark, data_dir, INDICATOR_FILES).withColumn(
        "lines", csv_lines("content")
    )
    boundary_lines = {
        "first_label": get("lines", 1),
        "last_label": when(row_count > 0, get("lines", row_count)),
    }
    return files.select(
        "file_id",
        "file_name",
        zeroifnull(octet_length("content")).cast("bigint").alias("size_bytes"),
        zeroifnull(array_size(csv_fields(get("lines", 0)))).alias("column_count"),
        row_count.cast("bigint").alias("row_count"),
        *(
            nullif(first_csv_field(line), lit("")).alias(name)
            for name, line in boundary_lines.items()
        ),
    )
