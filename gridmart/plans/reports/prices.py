"""Reports comparing electricity prices with inflation, production and exchange rates.

Time and sector attributes are derived from the fact table's key, so these reports filter the scan and
label the aggregates instead of joining dimensions. Rounding is half away from zero, on exact decimals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gridmart.functions.exact import (
    exact_sum,
    eval_as_decimal,
    rounded_mean,
    rounded_ratio,
    rounded_sum,
)
from gridmart.functions.periods import (
    Calendar,
    month_name,
    month_of,
    quarter_label,
    year_of,
    year_quarter,
)
from gridmart.functions.text import translate_code
from gridmart.model import (
    CALENDAR,
    CONSUMER_SECTORS,
    INDUSTRIAL_SECTOR,
    SECTORS,
    TOTAL_SECTOR,
)
from gridmart.operators.series import SeriesWindow
from gridmart.schema import FACT_RETAIL
from gridmart.sources.tables import read_table


def read_retail_in_calendar(
    spark: SparkSession, data_dir: str, sectors: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Read retail facts for the given sectors and calendar, adding a `year` column derived from the period."""
    facts_df = read_table(spark, data_dir, FACT_RETAIL)
    return facts_df.where(
        calendar.contains() & col("sector_id").isin(*sectors)
    ).withColumn("year", year_of())


def sector_name() -> Column:
    """Map `sector_id` to its sector name."""
    return translate_code("sector_id", SECTORS).alias("sector_name")


def monthly_price_vs_cpi(
    spark: SparkSession,
    data_dir: str,
    sector: str = INDUSTRIAL_SECTOR,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return monthly mean price and inflation for one sector, averaged across all economies."""
    monthly_df = (
        read_retail_in_calendar(spark, data_dir, [sector], calendar)
        .groupBy("period", "sector_id")
        .agg(
            rounded_mean("price_cents_kwh", 4).alias("avg_price_cents_kwh"),
            rounded_mean("cpi_pct_yoy", 4).alias("avg_cpi_pct_yoy"),
        )
    )
    return monthly_df.select(
        "period",
        year_of().alias("year"),
        month_of().alias("month"),
        quarter_label().alias("quarter_label"),
        sector_name(),
        "avg_price_cents_kwh",
        "avg_cpi_pct_yoy",
    )


def quarterly_price_by_sector(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return mean, maximum and minimum price, and mean inflation, per quarter and consumer sector."""
    facts_df = read_retail_in_calendar(spark, data_dir, CONSUMER_SECTORS, calendar)
    quarterly_df = facts_df.groupBy(
        "year", quarter_label().alias("quarter_label"), "sector_id"
    ).agg(
        rounded_mean("price_cents_kwh", 4).alias("avg_price"),
        F.round(F.max("price_cents_kwh"), 4).alias("max_price"),
        F.round(F.min("price_cents_kwh"), 4).alias("min_price"),
        rounded_mean("cpi_pct_yoy", 4).alias("avg_cpi"),
    )
    return quarterly_df.select(
        "year",
        "quarter_label",
        sector_name(),
        "avg_price",
        "max_price",
        "min_price",
        "avg_cpi",
    )


def yoy_price_change(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the year-over-year change in mean price per economy and consumer sector."""
    facts_df = read_retail_in_calendar(spark, data_dir, CONSUMER_SECTORS, calendar)
    yearly_df = facts_df.groupBy("country_code", "sector_id", "year").agg(
        exact_sum("price_cents_kwh").alias("sum"),
        count("price_cents_kwh").cast("smallint").alias("n"),
    )
    window = SeriesWindow(["country_code", "sector_id"], "year")
    lagged_df = yearly_df.withColumns(
        {"prior_sum": window.prior("sum"), "prior_n": window.prior("n")}
    )
    # Use a common denominator for both means so the change is rounded from its exact value.
    numerator = eval_as_decimal(
        lambda current, prior: current * col("prior_n") - prior * col("n"),
        "sum",
        "prior_sum",
    )
    denominator = eval_as_decimal(lambda prior: prior * col("n"), "prior_sum")
    return (
        lagged_df.where(col("year") > calendar.years[0])
        .withColumns({"rise": numerator, "base": denominator})
        .select(
            "country_code",
            sector_name(),
            "year",
            rounded_ratio("sum", "n", 4).alias("avg_price_current"),
            rounded_ratio("prior_sum", "prior_n", 4).alias("avg_price_prev_year"),
            rounded_ratio("rise", "base", 2, factor=100).alias("yoy_change_pct"),
        )
    )


def quarterly_production_vs_sales(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each economy's quarterly industrial production, industrial electricity sales and price, and unemployment."""
    facts_df = read_retail_in_calendar(spark, data_dir, [INDUSTRIAL_SECTOR], calendar)
    return facts_df.groupBy(
        "country_code", "year", quarter_label().alias("quarter_label")
    ).agg(
        rounded_mean("industrial_prod_usd", 2).alias("avg_industrial_prod"),
        rounded_sum("retail_sales_mwh", 2).alias("total_retail_mwh"),
        rounded_mean("price_cents_kwh", 4).alias("avg_price_cents_kwh"),
        rounded_mean("unemployment_rate", 4).alias("avg_unemployment"),
    )


def monthly_fx_vs_price(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each economy's monthly exchange rate, all-sector price and GDP. The facts are already at this grain."""
    return read_retail_in_calendar(spark, data_dir, [TOTAL_SECTOR], calendar).select(
        "country_code",
        "period",
        "year",
        month_of().alias("month"),
        month_name().alias("month_name"),
        F.round("exchange_rate_lcu_usd", 4).alias("avg_exchange_rate"),
        F.round("price_cents_kwh", 4).alias("avg_price_cents_kwh"),
        F.round("gdp_current_usd_mn", 2).alias("avg_gdp_usd_mn"),
    )


def quarterly_fx_vs_price(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Average each economy's monthly exchange rate and price by quarter."""
    monthly_df = monthly_fx_vs_price(spark, data_dir, calendar)
    means = (
        avg(name).alias(name) for name in ("avg_exchange_rate", "avg_price_cents_kwh")
    )
    return monthly_df.groupBy("country_code", year_quarter().alias("quarter")).agg(
        *means
    )
