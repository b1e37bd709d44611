"""Load landed API pages and workbooks into the three staged record tables read by all downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gridmart.functions.periods import Calendar, utc_now
from gridmart.functions.text import as_number
from gridmart.model import CALENDAR
from gridmart.operators.constraints import TableSpec
from gridmart.operators.ordering import number_rows
from gridmart.operators.reshape import union_by_name
from gridmart.plans.ingest.pages import PAGE_ORDER
from gridmart.plans.ingest.workbooks import CELL_READERS, read_layout, unreadable_files
from gridmart.runtime import materialize, run_concurrently, side_work
from gridmart.schema import (
    API_PAGES,
    ECONOMIES,
    FUEL_CODES,
    GENERATION_RECORDS,
    INDICATOR_RECORDS,
    RETAIL_RECORDS,
)
from gridmart.sources.csv_zone import report_rejects
from gridmart.sources.pages import GENERATION, RETAIL, Route, read_complete_requests
from gridmart.sources.tables import has_table, overwrite_table, read_table
from gridmart.sources.zones import claim_zone

# Each table's period, area, member and primary measure columns.
_SUMMARY_COLUMNS = {
    RETAIL_RECORDS: ("period", "stateid", "sectorid", "price"),
    GENERATION_RECORDS: ("period", "location", "fueltypeid", "generation"),
    INDICATOR_RECORDS: ("period_raw", "country", "indicator", "value"),
}


def write_record_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    calendar: Calendar = CALENDAR,
) -> str:
    """Overwrite the record tables in the `records` zone and return its path.

    The reference tables are also copied, so other jobs can use the zone as their input directory.
    """
    zone = claim_zone(spark, out_dir, "records")
    economies = read_table(spark, data_dir, ECONOMIES)

    def write_page_records(route: Route, table: TableSpec) -> None:
        records, failed_requests = read_complete_requests(
            read_table(spark, data_dir, API_PAGES), route, "fetched_at"
        )
        report_rejects(
            failed_requests,
            f"{zone}/failed_{route.name}_requests",
            f"{route.name} requests failed",
        )
        timestamped = records.withColumnRenamed("fetched_at", "extracted_at")
        overwrite_table(number_rows(timestamped, PAGE_ORDER, "record_id"), zone, table)

    def write_workbook_records() -> None:
        sheets = run_concurrently(
            spark,
            {
                layout: partial(read_layout, spark, data_dir, layout)
                for layout in CELL_READERS
            },
        )
        unreadable = union_by_name(map(unreadable_files, sheets.values()))
        report_rejects(
            unreadable, f"{zone}/unreadable_workbooks", "workbooks are unreadable"
        )
        # Materialize because row numbering scans its input twice: once to sample and once to sort.
        cell_dfs = (
            reader(sheets[layout], economies, calendar)
            for layout, reader in CELL_READERS.items()
        )
        cells = materialize(union_by_name(cell_dfs))
        numbered = number_rows(
            cells, ["file_id", "sheet_row", "sheet_column"], "record_id"
        )
        overwrite_table(
            numbered.withColumn("extracted_at", utc_now()), zone, INDICATOR_RECORDS
        )

    with side_work(spark) as background:
        background.start(partial(write_page_records, RETAIL, RETAIL_RECORDS))
        background.start(partial(write_page_records, GENERATION, GENERATION_RECORDS))
        for spec in (ECONOMIES, FUEL_CODES):
            if has_table(spark, data_dir, spec):
                background.start(
                    partial(
                        overwrite_table, read_table(spark, data_dir, spec), zone, spec
                    )
                )
        write_workbook_records()
    return zone


def stage_landed_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Load landed API pages and workbooks into the staged record tables under `<out_dir>/records`.

    No cleaning is applied, and IDs are deterministic. Failed requests and unreadable workbooks are reported
    alongside the tables. Returns each record's key and primary measure as `figure`, or as `mark` if non-numeric.
    """
    zone = write_record_tables(spark, data_dir, out_dir, calendar)
    key_cols = ("table_name", "record_id", "period", "area", "member")
    records = union_by_name(
        read_table(spark, zone, spec)
        .select(lit(spec.name), "record_id", *summary_cols)
        .toDF(*key_cols, "text")
        for spec, summary_cols in _SUMMARY_COLUMNS.items()
    )
    measure = as_number("text")
    return records.select(
        *key_cols,
        measure.alias("figure"),
        when(measure.isNull(), col("text")).alias("mark"),
    )
