"""Dashboard tables for production, inflation, GDP and peak prices."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, try_divide, when

from gridmart.functions.exact import rounded_mean
from gridmart.functions.periods import Calendar, year_of, year_quarter
from gridmart.model import CALENDAR, INDUSTRIAL_SECTOR
from gridmart.operators.cube import mean
from gridmart.operators.reshape import pivot_wide
from gridmart.operators.series import SeriesWindow
from gridmart.plans.marts.cubes import (
    GEOGRAPHY_HIERARCHY,
    macro_mart,
    build_region_lookup,
)
from gridmart.schema import DIM_COUNTRY, FACT_MACRO, FACT_RETAIL
from gridmart.sources.tables import read_table

BILLION = 1e9
# Mean prices that are equal to this many decimal places tie when ranking peaks.
_PEAK_DECIMALS = 8


def _aggregate_by_economy_and_year(
    spark: SparkSession, data_dir: str, *aggregates: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, FACT_MACRO)
        .groupBy("country_code", year_of().alias("year"))
        .agg(*aggregates)
    )


def production_pivot(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Pivot mean industrial production into geography rows and time columns, with subtotals and a grand total."""
    production = col("industrial_prod_usd")
    year = col("year")
    quarter = col("quarter")
    period_filters = {f"y{y}": year == y for y in calendar.years}
    period_filters |= {
        f"y{y}_q{q}": period_filters[f"y{y}"] & (quarter == q)
        for y, q in calendar.quarters
    }
    measures = {
        "all_periods": mean(production),
        **{
            name: mean(when(in_period, production))
            for name, in_period in period_filters.items()
        },
    }
    return replace(macro_mart(spark, data_dir), measures=measures).query(
        GEOGRAPHY_HIERARCHY, list(measures), totals=["geography"]
    )


def cpi_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean yearly inflation per economy, with its name from the country dimension."""
    yearly = _aggregate_by_economy_and_year(
        spark, data_dir, avg("cpi_pct_yoy").alias("avg_cpi")
    )
    enriched = yearly.join(
        read_table(spark, data_dir, DIM_COUNTRY), "country_code", "left"
    )
    return enriched.select("country_code", "country_name", "year", "avg_cpi")


def cpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean yearly inflation per region, averaging monthly values rather than per-economy means."""
    cpi = col("cpi_pct_yoy")
    yearly = _aggregate_by_economy_and_year(
        spark, data_dir, F.sum(cpi).alias("sum"), count(cpi).alias("n")
    )
    return (
        build_region_lookup(spark, data_dir)
        .attach(yearly)
        .groupBy("region", "year")
        .agg(
            count("*").alias("economy_count"),
            try_divide(F.sum("sum"), F.sum("n")).alias("avg_cpi"),
        )
    )


def gdp_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP per economy and year, and its sum over all years. Annual GDP repeats each month, so it is averaged."""
    yearly = _aggregate_by_economy_and_year(
        spark, data_dir, avg("gdp_current_usd_mn").alias("avg_gdp")
    )
    with_totals = yearly.withColumn(
        "stacked_gdp",
        F.sum("avg_gdp").over(SeriesWindow(["country_code"], "year").whole),
    )
    return (
        build_region_lookup(spark, data_dir)
        .attach(with_totals)
        .select(*GEOGRAPHY_HIERARCHY, "year", "avg_gdp", "stacked_gdp")
    )


def quarterly_production_matrix(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return mean industrial production in billions, with a row per economy and a column per calendar quarter."""
    quarter_columns = {
        f"{year}Q{quarter}": f"y{year}_q{quarter}"
        for year, quarter in calendar.quarters
    }
    facts = read_table(spark, data_dir, FACT_MACRO).withColumns(
        {"quarter": year_quarter(), "billions": col("industrial_prod_usd") / BILLION}
    )
    return pivot_wide(
        facts, ["country_code"], "quarter", quarter_columns, "billions", avg
    )


def peak_price_quarters(
    spark: SparkSession, data_dir: str, peaks: int = 2
) -> DataFrame:
    """Return each economy's mean industrial price for the quarters in the macro fact, flagging the highest."""
    quarter_label = year_quarter(separator="-").alias("quarter_label")
    price = col("price_cents_kwh")
    quarterly_prices = (
        read_table(spark, data_dir, FACT_RETAIL)
        .where((col("sector_id") == INDUSTRIAL_SECTOR) & price.isNotNull())
        .groupBy("country_code", quarter_label)
        .agg(
            avg(price).alias("avg_price"),
            rounded_mean(price, _PEAK_DECIMALS).alias("compared"),
        )
    )
    macro_quarters = (
        read_table(spark, data_dir, FACT_MACRO)
        .select("period")
        .distinct()
        .select(quarter_label)
    )
    is_peak = SeriesWindow(["country_code"], "quarter_label").is_among_highest(
        "compared", peaks
    )
    # Safe to broadcast: one row per distinct month, regardless of the number of economies.
    matched_prices = quarterly_prices.join(
        broadcast(macro_quarters), "quarter_label", "left_semi"
    )
    return matched_prices.select(
        "country_code", "quarter_label", "avg_price", is_peak.alias("is_peak")
    )
