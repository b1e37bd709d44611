"""Build the three fact tables for the scheduled load, keeping the first ingested record per key.

Each fact is deduplicated by key before any join. This bounds the row count per economy regardless
of how often it was extracted, so downstream joins and windows have no hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    isnotnull,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from gridmart.functions.periods import Calendar, calendar_parts, year_of
from gridmart.functions.text import as_number, has_valid_length
from gridmart.model import CALENDAR, CODE_LENGTH, INDICATORS, MACRO_MEASURES
from gridmart.operators.dedup import keep_first, sort_key
from gridmart.operators.series import SeriesWindow
from gridmart.plans.transform.electricity import (
    classify_fuels,
    filter_core_fuels,
    is_utility_record,
    filter_valid_months,
    filter_listed_economies,
    retail_measure_columns,
)
from gridmart.plans.transform.indicators import parse_indicator_records
from gridmart.schema import (
    ECONOMIES,
    FACT_GENERATION,
    FACT_MACRO,
    FACT_RETAIL,
    FUEL_CODES,
    GENERATION_RECORDS,
    INDICATOR_RECORDS,
    RETAIL_RECORDS,
)
from gridmart.sources.tables import read_table

RECORD_ORDER = ("record_id",)

_GDP = INDICATORS["gdp"]


def _select_valid_keys(
    records: DataFrame,
    area_column: str,
    member_column: str,
    member_alias: str,
    *extra_columns: Column | str
) -> DataFrame:
    valid = filter_valid_months(
        records.where(
            isnotnull(area_column) & has_valid_length(member_column, CODE_LENGTH)
        )
    )
    return valid.select(
        "period",
        col(member_column).alias(member_alias),
        col(area_column).alias("country_code"),
        *extra_columns
    )


def select_valid_retail(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact key, measures and `extra_columns` from staged retail records with a valid key."""
    return _select_valid_keys(
        records,
        "stateid",
        "sectorid",
        "sector_id",
        *retail_measure_columns(),
        *extra_columns
    )


def select_valid_generation(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact key, net generation and `extra_columns` from staged utility records with a valid key."""
    net_generation = as_number("generation").alias("net_generation_mwh")
    return _select_valid_keys(
        records.where(is_utility_record()),
        "location",
        "fueltypeid",
        "fuel_type_id",
        net_generation,
        *extra_columns
    )


def with_time_keys(df: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Add `year` and `time_id`. Periods outside the calendar get a null `time_id`."""
    return df.withColumns({"time_id": calendar.time_id(), "year": year_of()})


def build_monthly_macro(
    indicator_records: DataFrame, order_by: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Pivot the five indicators to one row per country name and month with a CPI record.

    Annual GDP is forward-filled in two ways: from all months in the GDP column, and only from
    months with a CPI record in `gdp_on_cpi_months`.
    """
    order_key = sort_key(order_by)
    first_values = (
        min_by("value", when(col("indicator") == indicator, order_key)).alias(measure)
        for indicator, measure in INDICATORS.items()
    )
    series = SeriesWindow(["country_name"])
    return (
        indicator_records.groupBy("country_name", "period")
        .agg(bool_or(col("indicator") == "cpi").alias("has_cpi"), *first_values)
        .withColumns(
            {
                _GDP: series.forward_fill(_GDP),
                "gdp_on_cpi_months": series.forward_fill(
                    when(col("has_cpi"), col(_GDP))
                ),
            }
        )
        .where("has_cpi")
        .drop("has_cpi")
    )


def with_cpi_aligned_gdp(monthly_macro: DataFrame) -> DataFrame:
    """Replace GDP in the `build_monthly_macro` output with `gdp_on_cpi_months`, as used by the retail fact."""
    return monthly_macro.drop(_GDP).withColumnRenamed("gdp_on_cpi_months", _GDP)


def build_macro_fact(monthly_macro: DataFrame, economies: DataFrame) -> DataFrame:
    """Build the macro fact by joining the `build_monthly_macro` output to the listed economies."""
    return FACT_MACRO.conform(
        monthly_macro.join(economies, "country_name").select("*", *calendar_parts())
    )


def build_macro_lookup(monthly_macro: DataFrame, economies: DataFrame) -> DataFrame:
    """Build one row per listed economy with `country_code` and `macro`, a map from period to measures.

    `monthly_macro` has one row per country name and calendar month, which bounds the map size. A single
    join to this lookup filters a fact to the listed economies and adds their measures, saving a shuffle.
    """
    measures_by_period = map_from_entries(
        collect_list(struct("period", struct(*MACRO_MEASURES)))
    )
    macro_by_country = monthly_macro.groupBy("country_name").agg(
        measures_by_period.alias("macro")
    )
    # Hint a sort-merge join: Spark overestimates this join's output size and would broadcast a mid-sized fact instead.
    return (
        economies.join(macro_by_country, "country_name", "left")
        .select("country_code", "macro")
        .hint("merge")
    )


def with_macro_measures(joined: DataFrame) -> DataFrame:
    """Replace the map from `build_macro_lookup` with the measures for each row's period, or nulls if missing."""
    return (
        joined.withColumn("macro", try_element_at("macro", col("period")))
        .select("*", "macro.*")
        .drop("macro")
    )


def build_retail_fact(
    records: DataFrame,
    monthly_macro: DataFrame,
    economies: DataFrame,
    order_by: Sequence[str] = RECORD_ORDER,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the retail fact from staged records and `monthly_macro`. Macro measures repeat on each sector's row."""
    deduplicated = keep_first(
        select_valid_retail(records, *order_by), FACT_RETAIL.key[::-1], order_by
    )
    joined = deduplicated.join(
        build_macro_lookup(with_cpi_aligned_gdp(monthly_macro), economies),
        "country_code",
    )
    return FACT_RETAIL.conform(with_time_keys(with_macro_measures(joined), calendar))


def build_generation_fact(
    records: DataFrame,
    economies: DataFrame,
    fuel_codes: DataFrame,
    order_by: Sequence[str] = RECORD_ORDER,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the generation fact from the first staged record per key. Values are never summed."""
    deduplicated = filter_listed_economies(
        keep_first(
            select_valid_generation(records, *order_by),
            FACT_GENERATION.key[::-1],
            order_by,
        ),
        economies,
    )
    return FACT_GENERATION.conform(
        with_time_keys(
            classify_fuels(deduplicated, filter_core_fuels(fuel_codes)), calendar
        )
    )


def _read_monthly_macro(
    spark: SparkSession, data_dir: str, calendar: Calendar
) -> DataFrame:
    return build_monthly_macro(
        parse_indicator_records(
            read_table(spark, data_dir, INDICATOR_RECORDS), calendar
        )
    )


def build_fact_retail(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build one retail row per month, sector and listed economy, enriched with macro measures."""
    records = read_table(spark, data_dir, RETAIL_RECORDS)
    economies = read_table(spark, data_dir, ECONOMIES)
    return build_retail_fact(
        records,
        _read_monthly_macro(spark, data_dir, calendar),
        economies,
        calendar=calendar,
    )


def build_fact_generation(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build one generation row per month, fuel and listed economy, enriched with fuel attributes."""
    inputs = (
        read_table(spark, data_dir, spec)
        for spec in (GENERATION_RECORDS, ECONOMIES, FUEL_CODES)
    )
    return build_generation_fact(*inputs, calendar=calendar)


def build_fact_macro(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build one macro row per listed economy and month with a CPI record, with annual GDP forward-filled."""
    return build_macro_fact(
        _read_monthly_macro(spark, data_dir, calendar),
        read_table(spark, data_dir, ECONOMIES),
    )


def align_indicators_on_cpi(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the retail fact's indicators in wide format, flagging rows where the macro fact's GDP differs.

    GDP differs when an economy has no January CPI record, because the retail fact then misses that year's GDP.
    """
    monthly_macro = _read_monthly_macro(spark, data_dir, calendar)
    flagged = monthly_macro.withColumn(
        "gdp_differs", ~col(_GDP).eqNullSafe(col("gdp_on_cpi_months"))
    )
    joined = with_cpi_aligned_gdp(flagged).join(
        read_table(spark, data_dir, ECONOMIES), "country_name"
    )
    return joined.select("country_code", "period", *MACRO_MEASURES, "gdp_differs")
