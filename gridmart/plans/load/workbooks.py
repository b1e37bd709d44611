"""Load the macro fact from workbooks by converting them to the scheduled load's input format."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridmart.functions.periods import Calendar
from gridmart.model import CALENDAR, MACRO_MEASURES
from gridmart.operators.reshape import union_by_name
from gridmart.plans.ingest.indicator_files import (
    LINE_ORDER,
    require_all_indicators,
    stage_files,
)
from gridmart.plans.ingest.workbooks import (
    convert_workbooks_to_csv,
    read_converted_files,
)
from gridmart.plans.load.loader import adopt_stored_tables, load_tables, get_warehouse
from gridmart.plans.transform.facts import build_macro_fact, build_monthly_macro
from gridmart.runtime import materialize, resolve_output_folder, run_concurrently
from gridmart.schema import ECONOMIES, FACT_MACRO, INDICATOR_FILES
from gridmart.sources.tables import has_table, read_table
from gridmart.sources.zones import claim_zone


def load_macro_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Convert the workbooks to CSV and load the macro fact from those files and any landed indicator files.

    The workbook takes precedence when both have a value. The job fails if an indicator has no file in either source.
    Returns the full fact table, with a `replaced` flag indicating whether each row's month was overwritten.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    staging_dir = claim_zone(spark, out_dir, "staging")
    warehouse = get_warehouse(spark, out_dir)
    economies = read_table(spark, data_dir, ECONOMIES)
    convert_workbooks_to_csv(spark, data_dir, out_dir, calendar)
    # Sources in order of precedence. File IDs can collide across sources, so each has its own staging folder.
    sources = {f"{staging_dir}/converted": read_converted_files(spark, out_dir)}
    if has_table(spark, data_dir, INDICATOR_FILES):
        sources[staging_dir] = read_table(spark, data_dir, INDICATOR_FILES)
    require_all_indicators(union_by_name(sources.values()))

    tasks = {
        folder: partial(stage_files, files, economies, folder, calendar)
        for folder, files in sources.items()
    }
    staged = run_concurrently(
        spark,
        tasks
        | {"adopt": partial(adopt_stored_tables, warehouse, data_dir, [FACT_MACRO])},
    )
    observations = union_by_name(
        staged[folder].withColumn("delivery", lit(priority))
        for priority, folder in enumerate(sources)
    )
    batch = materialize(
        build_macro_fact(
            build_monthly_macro(observations, ("delivery", *LINE_ORDER)), economies
        )
    )
    load = load_tables(warehouse, {FACT_MACRO: batch})
    is_replaced = (
        col("period").isin(load.replaced_periods(FACT_MACRO)).alias("replaced")
    )
    return load.after.read(FACT_MACRO).select(
        *FACT_MACRO.key, "country_name", *MACRO_MEASURES, is_replaced
    )
