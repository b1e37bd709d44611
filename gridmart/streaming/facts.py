"""Streaming upserts for fact tables and their views, keeping the latest extract for each key.

The latest record is selected as a maximum, so arrival order and duplicates do not affect the result.
Stale records are dropped before any write, and rows with other keys are never deleted.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridmart.functions.periods import Calendar
from gridmart.model import CALENDAR, MACRO_MEASURES, RETAIL_MEASURES
from gridmart.operators.constraints import TableSpec
from gridmart.operators.cube import row_count
from gridmart.plans.load.loader import month_numbering, get_warehouse, write_dimension
from gridmart.plans.load.views import (
    GENERATION_MONTHLY,
    RETAIL_MONTHLY,
    View,
    retail_totals,
)
from gridmart.plans.transform.dimensions import build_time_members, build_sector_members
from gridmart.plans.transform.electricity import (
    classify_fuels,
    filter_core_fuels,
    filter_listed_economies,
)
from gridmart.plans.transform.facts import (
    with_cpi_aligned_gdp,
    select_valid_generation,
    select_valid_retail,
    build_macro_fact,
    build_monthly_macro,
    with_time_keys,
)
from gridmart.plans.transform.indicators import parse_indicator_records
from gridmart.runtime import materialize
from gridmart.schema import (
    DIM_SECTOR,
    DIM_TIME,
    ECONOMIES,
    FACT_GENERATION,
    FACT_MACRO,
    FACT_RETAIL,
    FUEL_ATTRIBUTES,
    FUEL_CODES,
    GENERATION_RECORDS,
    INDICATOR_RECORDS,
    RETAIL_RECORDS,
)
from gridmart.sources.tables import read_table
from gridmart.sources.warehouse import Draft
from gridmart.streaming.live import (
    ECONOMIES_PER_BUCKET,
    LINEAGE_COLUMNS,
    LiveTable,
    bucket_count,
    get_latest_records,
)
from gridmart.streaming.runner import FILES_PER_BATCH, process_new_files

LATEST_GENERATION = FACT_GENERATION.extended(LINEAGE_COLUMNS)
LATEST_RETAIL_FACT = FACT_RETAIL.extended(LINEAGE_COLUMNS)
LATEST_RETAIL = TableSpec(
    "newest_retail",
    {
        **dict.fromkeys(FACT_RETAIL.key, "string"),
        **dict.fromkeys(RETAIL_MEASURES, "double"),
        **LINEAGE_COLUMNS,
    },
    key=FACT_RETAIL.key,
    by_period=True,
)
LATEST_INDICATORS = TableSpec(
    "newest_indicators",
    {
        "period": "string",
        "indicator": "string",
        "country_name": "string",
        "value": "double",
        **LINEAGE_COLUMNS,
    },
    key=("period", "indicator", "country_name"),
    by_period=True,
)
# The retail stream keeps its own copy so records already processed by the macro stream still count as new.
RETAIL_INDICATORS = replace(LATEST_INDICATORS, name="newest_retail_indicators")
RETAIL_TOTALS = TableSpec(
    "mv_retail_monthly",
    {
        "period": "string",
        "sector_id": "string",
        "economy_count": "bigint",
        **dict.fromkeys(
            ("avg_price_cents_kwh", "total_sales_mwh", "total_revenue_usd_mn"), "double"
        ),
    },
)
_RETAIL_SUMMARY = View(
    RETAIL_TOTALS,
    LATEST_RETAIL,
    ("sector_id",),
    lambda: {"economy_count": row_count(), **retail_totals()},
)


class AlreadyLoaded(RuntimeError):
    """A stream's target fact table was already populated by a batch load."""


def _require_not_batch_loaded(
    spark: SparkSession,
    out_dir: str | None,
    fact_spec: TableSpec,
    records_spec: TableSpec,
) -> None:
    """Raise if the fact table was populated by a batch load.

    Macro measures are derived from all of an economy's records. Batch loads do not retain those
    records, so recomputing from a single new one would null out the other values.
    """
    snapshot = get_warehouse(spark, out_dir).current()
    if snapshot.parts(fact_spec) and not snapshot.has(records_spec):
        raise AlreadyLoaded(
            f"{fact_spec.name} in {snapshot.warehouse.root} was not streamed; choose another output folder"
        )


def _upsert_indicators(
    records_df: DataFrame, indicator_table: LiveTable, calendar: Calendar
) -> DataFrame:
    """Upsert and return the indicator records that are new or supersede a stored row."""
    updates_df = indicator_table.winners(
        get_latest_records(
            parse_indicator_records(records_df, calendar), indicator_table.spec
        )
    )
    indicator_table.upsert(updates_df)
    return updates_df


def stream_generation_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    calendar: Calendar = CALENDAR,
    bucket_economies: int = ECONOMIES_PER_BUCKET,
) -> DataFrame:
    """Update the generation fact table and its view from new extracts, and return the fact table."""
    num_buckets = bucket_count(read_table(spark, data_dir, ECONOMIES), bucket_economies)

    def upsert_batch(draft: Draft, records_df: DataFrame) -> None:
        fact_table = LiveTable(draft, LATEST_GENERATION, num_buckets)
        latest_df = get_latest_records(
            select_valid_generation(records_df, *LINEAGE_COLUMNS), fact_table.spec
        )
        listed_df = filter_listed_economies(
            latest_df, read_table(spark, data_dir, ECONOMIES)
        )
        classified_df = classify_fuels(
            listed_df, filter_core_fuels(read_table(spark, data_dir, FUEL_CODES))
        )
        fact_table.upsert(
            fact_table.winners(
                month_numbering(draft)(with_time_keys(classified_df, calendar))
            )
        )
        fact_table.refresh(GENERATION_MONTHLY, calendar)

    fact_df = process_new_files(
        spark, data_dir, [GENERATION_RECORDS], upsert_batch, out_dir, files_per_batch
    ).read(LATEST_GENERATION)
    return fact_df.select(
        *FACT_GENERATION.key, *FUEL_ATTRIBUTES, "net_generation_mwh", "extracted_at"
    )


def stream_retail_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    bucket_economies: int = ECONOMIES_PER_BUCKET,
) -> DataFrame:
    """Update and return the monthly retail summary, with revisions replacing earlier values."""
    num_buckets = bucket_count(read_table(spark, data_dir, ECONOMIES), bucket_economies)

    def upsert_batch(draft: Draft, records_df: DataFrame) -> None:
        retail_table = LiveTable(draft, LATEST_RETAIL, num_buckets)
        latest_df = get_latest_records(
            select_valid_retail(records_df, *LINEAGE_COLUMNS), retail_table.spec
        )
        retail_table.upsert(
            retail_table.winners(
                filter_listed_economies(
                    latest_df, read_table(spark, data_dir, ECONOMIES)
                )
            )
        )
        retail_table.refresh(_RETAIL_SUMMARY, CALENDAR)

    return process_new_files(
        spark, data_dir, [RETAIL_RECORDS], upsert_batch, out_dir, files_per_batch
    ).read(RETAIL_TOTALS)


def stream_macro_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    calendar: Calendar = CALENDAR,
    bucket_economies: int = ECONOMIES_PER_BUCKET,
) -> DataFrame:
    """Update the macro fact table from new indicator records and return it.

    GDP is forward-filled, so each revised economy's full series is recomputed and the changed rows
    are upserted. Raises `AlreadyLoaded` if a batch load populated the fact table.
    """
    _require_not_batch_loaded(spark, out_dir, FACT_MACRO, LATEST_INDICATORS)
    num_buckets = bucket_count(read_table(spark, data_dir, ECONOMIES), bucket_economies)

    def upsert_batch(draft: Draft, records_df: DataFrame) -> None:
        indicator_table = LiveTable(draft, LATEST_INDICATORS, num_buckets)
        fact_table = LiveTable(draft, FACT_MACRO, num_buckets)
        updates_df = _upsert_indicators(records_df, indicator_table, calendar)
        revised_economies_df = materialize(
            read_table(spark, data_dir, ECONOMIES).join(
                updates_df, "country_name", "left_semi"
            )
        )
        fact_table.upsert_changed(
            build_macro_fact(
                build_monthly_macro(indicator_table.rows_of(revised_economies_df)),
                revised_economies_df,
            ),
            fact_table.rows_of(revised_economies_df),
        )

    fact_df = process_new_files(
        spark, data_dir, [INDICATOR_RECORDS], upsert_batch, out_dir, files_per_batch
    ).read(FACT_MACRO)
    return fact_df.select(*FACT_MACRO.key, *MACRO_MEASURES)


def stream_retail_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    calendar: Calendar = CALENDAR,
    bucket_economies: int = ECONOMIES_PER_BUCKET,
) -> DataFrame:
    """Update the retail fact table and its view from new retail and indicator records, and return the fact table.

    A late-arriving indicator updates every row that depends on it. The time and sector dimensions are also
    maintained, so the retail reports can run on this warehouse. Raises `AlreadyLoaded` if a batch load
    populated the fact table.
    """
    _require_not_batch_loaded(spark, out_dir, FACT_RETAIL, RETAIL_INDICATORS)
    num_buckets = bucket_count(read_table(spark, data_dir, ECONOMIES), bucket_economies)

    def upsert_batch(
        draft: Draft, retail_df: DataFrame, indicators_df: DataFrame
    ) -> None:
        indicator_table = LiveTable(draft, RETAIL_INDICATORS, num_buckets)
        fact_table = LiveTable(draft, LATEST_RETAIL_FACT, num_buckets)
        economies_df = read_table(spark, data_dir, ECONOMIES)
        renumber_months = month_numbering(draft)
        updates_df = fact_table.winners(
            filter_listed_economies(
                get_latest_records(
                    select_valid_retail(retail_df, *LINEAGE_COLUMNS), fact_table.spec
                ),
                economies_df,
            )
        )
        revised_economies_df = economies_df.join(
            _upsert_indicators(indicators_df, indicator_table, calendar),
            "country_name",
            "left_semi",
        )
        affected_economies_df = materialize(
            revised_economies_df.unionByName(
                economies_df.join(updates_df, "country_code", "left_semi")
            ).distinct()
        )

        existing_df = fact_table.rows_of(revised_economies_df)
        merged_df = updates_df.unionByName(
            existing_df.select(*updates_df.columns).join(
                updates_df, list(FACT_RETAIL.key), "left_anti"
            )
        )
        macro_df = with_cpi_aligned_gdp(
            build_monthly_macro(indicator_table.rows_of(affected_economies_df))
        ).join(affected_economies_df, "country_name")
        fact_table.upsert_changed(
            renumber_months(
                with_time_keys(
                    merged_df.join(macro_df, list(FACT_MACRO.key), "left"), calendar
                )
            ),
            existing_df,
        )
        fact_table.refresh(RETAIL_MONTHLY, calendar)
        if draft.read(DIM_TIME).where(calendar.contains()).count() < len(
            calendar.periods
        ):
            write_dimension(
                draft,
                DIM_TIME,
                renumber_months(DIM_TIME.conform(build_time_members(spark, calendar))),
            )
            write_dimension(draft, DIM_SECTOR, build_sector_members(spark))

    source_specs = [RETAIL_RECORDS, INDICATOR_RECORDS]
    return process_new_files(
        spark, data_dir, source_specs, upsert_batch, out_dir, files_per_batch
    ).read(FACT_RETAIL)
