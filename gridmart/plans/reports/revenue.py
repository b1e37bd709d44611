"""Reports on electricity revenue share by consumer sector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline_outer,
    lit,
    struct,
    when,
)

from gridmart.functions.exact import (
    Total,
    as_double,
    exact_total,
    percent,
    rounded_percent,
    rounded_total,
)
from gridmart.functions.periods import Calendar, year_of
from gridmart.model import CALENDAR, CONSUMER_SECTORS, SECTORS
from gridmart.operators.dedup import keep_first
from gridmart.operators.reshape import pivot_wide
from gridmart.operators.series import SeriesWindow
from gridmart.plans.reports.prices import read_retail_in_calendar
from gridmart.plans.transform.electricity import filter_listed_economies
from gridmart.plans.transform.facts import RECORD_ORDER, select_valid_retail
from gridmart.schema import ECONOMIES, FACT_RETAIL, RETAIL_RECORDS
from gridmart.sources.tables import read_table

# Exclusive thresholds for a strong industrial share (percent) and a residential share shift (percentage points).
STRONG_INDUSTRY_SHARE = 30
STRUCTURAL_SHIFT_POINTS = 1


def compute_revenue_shares(
    facts_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute total revenue, mean monthly revenue and share of group revenue per consumer sector, to 2 decimal places.

    The three sector totals and the group total are computed in one aggregation to avoid a second shuffle.
    """
    revenue = col("revenue_million_usd")
    sector_aggregates = []
    for code in CONSUMER_SECTORS:
        in_sector = col("sector_id") == code
        sector_aggregates.append(
            struct(
                lit(SECTORS[code]).alias("sector_name"),
                bool_or(in_sector).alias("has_rows"),
                exact_total(when(in_sector, revenue)).packed().alias("part"),
                count(when(in_sector, revenue)).alias("n"),
            )
        )
    sector_total = Total.unpacked("part")
    group_total = Total.unpacked("whole")
    return (
        facts_df.groupBy(*group_columns)
        .agg(
            exact_total(revenue).packed().alias("whole"),
            array(*sector_aggregates).alias("sectors"),
        )
        .select(*group_columns, "whole", inline_outer("sectors"))
        .where("has_rows")
        .withColumn("share", percent(as_double(sector_total), as_double(group_total)))
        .select(
            *group_columns,
            "sector_name",
            rounded_total(sector_total, 2).alias("total_revenue_musd"),
            rounded_total(sector_total, 2, divisor=col("n")).alias(
                "avg_monthly_revenue"
            ),
            rounded_percent(sector_total, group_total, col("share"), 2).alias(
                "revenue_share_pct"
            ),
        )
    )


def revenue_share_by_sector(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute each consumer sector's share of electricity revenue per economy and year."""
    return compute_revenue_shares(
        read_retail_in_calendar(spark, data_dir, CONSUMER_SECTORS, calendar),
        ["country_code", "year"],
    )


def revenue_share_from_records(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute yearly sector revenue shares across all listed economies directly from the staged records."""
    valid_df = select_valid_retail(
        read_table(spark, data_dir, RETAIL_RECORDS), *RECORD_ORDER
    )
    filtered_df = valid_df.where(
        calendar.contains() & col("sector_id").isin(*CONSUMER_SECTORS)
    )
    facts_df = filter_listed_economies(
        keep_first(filtered_df, FACT_RETAIL.key, RECORD_ORDER),
        read_table(spark, data_dir, ECONOMIES),
    )
    return compute_revenue_shares(facts_df.withColumn("year", year_of()), ["year"])


def revenue_structure_shift(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Pivot each economy's yearly sector shares, flagging strong industrial shares and final-year residential shifts."""
    share_columns = {
        SECTORS[code]: f"{SECTORS[code].lower()}_share" for code in CONSUMER_SECTORS
    }
    shares_df = revenue_share_by_sector(spark, data_dir, calendar)
    residential = col("residential_share")
    yoy_change = F.round(
        residential - SeriesWindow(["country_code"], "year").prior(residential), 2
    )
    return (
        pivot_wide(
            shares_df,
            ["country_code", "year"],
            "sector_name",
            share_columns,
            "revenue_share_pct",
        )
        .withColumn("industry_strong", col("industrial_share") > STRONG_INDUSTRY_SHARE)
        .withColumn(
            "residential_change", when(col("year") == calendar.years[-1], yoy_change)
        )
        .withColumn(
            "structural_shift", F.abs("residential_change") > STRUCTURAL_SHIFT_POINTS
        )
    )
