"""End-to-end analysis pipeline: extract, quality report and transform."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridmart.functions.periods import Calendar
from gridmart.model import CALENDAR
from gridmart.operators.profiling import column_totals
from gridmart.operators.reshape import union_by_name
from gridmart.plans.ingest.records import write_record_tables
from gridmart.plans.quality.report import write_quality_report
from gridmart.plans.transform.zones import write_analysis_tables
from gridmart.runtime import resolve_output_folder, run_concurrently
from gridmart.sources.zones import claim_zone

_AUDITED_TABLES = ("fact_retail", "generation", "indicators")


def landed_files_to_clean_zone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Stage the landed pages and workbooks, then write the quality report and the clean analysis tables.

    Overwrites `records`, `quality` and `analysis` under `out_dir`. Returns the row count, missing value count
    and sum of every staged and clean column, for reconciling the data before and after cleaning.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    quality_dir = claim_zone(spark, out_dir, "quality")
    analysis_dir = claim_zone(spark, out_dir, "analysis")
    records_dir = write_record_tables(spark, data_dir, out_dir, calendar)
    steps = {
        "report": partial(write_quality_report, spark, records_dir, quality_dir),
        "clean": partial(
            write_analysis_tables, spark, records_dir, analysis_dir, calendar
        ),
    }
    results = run_concurrently(spark, steps)
    staged_totals = results["report"]["cells_by_column"].withColumn(
        "zone", lit("staged")
    )
    clean_totals = (
        column_totals(results["clean"][name]).withColumns(
            {"zone": lit("clean"), "dataset": lit(name)}
        )
        for name in _AUDITED_TABLES
    )
    totals = union_by_name([staged_totals, *clean_totals]).where(col("row_count") > 0)
    return totals.select(
        "zone", "dataset", "column_name", "row_count", "missing_count", "value_sum"
    )
