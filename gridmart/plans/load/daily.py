"""The scheduled job: extract, transform, load and refresh views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from gridmart.functions.periods import Calendar
from gridmart.model import CALENDAR
from gridmart.operators.reshape import union_by_name
from gridmart.plans.ingest.indicator_files import (
    LINE_ORDER,
    require_all_indicators,
    stage_files,
)
from gridmart.plans.ingest.pages import PAGE_ORDER, stage_pages
from gridmart.plans.load.loader import (
    LoadResult,
    adopt_stored_tables,
    load_tables,
    get_warehouse,
)
from gridmart.plans.load.views import refresh_views
from gridmart.plans.transform.zones import Staged, write_star_schema
from gridmart.runtime import resolve_output_folder, run_concurrently, side_work
from gridmart.schema import (
    API_PAGES,
    ECONOMIES,
    FACT_GENERATION,
    FACT_MACRO,
    FACT_RETAIL,
    FUEL_CODES,
    INDICATOR_FILES,
)
from gridmart.sources.pages import GENERATION, RETAIL
from gridmart.sources.tables import read_table
from gridmart.sources.zones import claim_zone

# The measure summed to produce each fact table's control total.
_CONTROL_MEASURES = {
    FACT_RETAIL: "revenue_million_usd",
    FACT_GENERATION: "net_generation_mwh",
    FACT_MACRO: "cpi_pct_yoy",
}


def _control_totals(load: LoadResult) -> DataFrame:
    fact_rows = union_by_name(
        load.after.read(fact).select(
            lit(fact.name).alias("table_name"),
            "period",
            col("period").isin(load.replaced_periods(fact)).alias("replaced"),
            "country_code",
            col(measure).alias("measure"),
        )
        for fact, measure in _CONTROL_MEASURES.items()
    )
    totals = fact_rows.groupBy("table_name", "period", "replaced").agg(
        count("*").alias("row_count"),
        count_distinct("country_code").alias("economy_count"),
        F.sum("measure").alias("measure_sum"),
    )
    return totals.select(
        "table_name", "period", "row_count", "economy_count", "measure_sum", "replaced"
    )


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Load landed API pages and indicator files into the star schema and refresh the views.

    Writes `staging`, `clean` and `warehouse` under `out_dir`; a new warehouse is seeded from the
    stored tables. The zones are overwritten and the load is atomic, so rerunning the job recovers
    from a failure at any step. Returns control totals per fact table and month.
    """
    pages = read_table(spark, data_dir, API_PAGES)
    files = read_table(spark, data_dir, INDICATOR_FILES)
    economies = read_table(spark, data_dir, ECONOMIES)
    fuel_codes = read_table(spark, data_dir, FUEL_CODES)
    require_all_indicators(files)

    out_dir = resolve_output_folder(spark, out_dir)
    staging_dir = claim_zone(spark, out_dir, "staging")
    clean_dir = claim_zone(spark, out_dir, "clean")
    warehouse = get_warehouse(spark, out_dir)
    with side_work(spark) as export_tasks, side_work(spark) as seed_tasks:
        seed_tasks.start(lambda: adopt_stored_tables(warehouse, data_dir))
        extract_tasks = {
            "figures": lambda: stage_files(
                files, economies, staging_dir, calendar, export_tasks
            ),
            "retail": lambda: stage_pages(pages, RETAIL, staging_dir, export_tasks),
            "generation": lambda: stage_pages(
                pages, GENERATION, staging_dir, export_tasks
            ),
        }
        staged = Staged(
            **run_concurrently(spark, extract_tasks),
            economies=economies,
            fuel_codes=fuel_codes,
            record_order=PAGE_ORDER,
            figure_order=LINE_ORDER,
        )
        tables = write_star_schema(staged, clean_dir, export_tasks, calendar)
        seed_tasks.wait()
        # Publish only after both zones have been fully written.
        load = load_tables(warehouse, tables, approve=lambda _: export_tasks.wait())
    refresh_views(warehouse, load.after.read, calendar=calendar)
    return _control_totals(load)
