"""Clean staged indicator records and align annual and monthly series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    max_by,
    min_by,
    substring,
    translate,
    when,
)

from gridmart.functions.periods import (
    DASHED_LABEL,
    MONTHLY_LABEL,
    YEAR_LABEL,
    Calendar,
    calendar_parts,
    parse_month_label,
    parse_plain_year,
    year_of,
)
from gridmart.functions.text import as_number
from gridmart.model import CALENDAR, INDICATORS, MACRO_MEASURES
from gridmart.operators.columns import parse_and_filter
from gridmart.operators.dedup import keep_first, keep_last
from gridmart.operators.reshape import fill_missing_months, explode_years_to_months
from gridmart.operators.series import SeriesWindow
from gridmart.schema import ECONOMIES, INDICATOR_RECORDS
from gridmart.sources.tables import read_table

_MONTH_LABELS = (MONTHLY_LABEL, DASHED_LABEL)
_CPI, _GDP = INDICATORS["cpi"], INDICATORS["gdp"]


def parse_indicator_records(
    records: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Parse records into `period`, `country_name` and a numeric `value`, keeping periods within the calendar."""
    parsed = parse_and_filter(
        records.where(isnotnull("country")), "period", parse_month_label("period_raw")
    )
    typed = parsed.where(calendar.contains()).withColumn("value", as_number("value"))
    return typed.withColumnRenamed("country", "country_name").drop("period_raw")


def _filter_valid_records(
    records: DataFrame, period: Column, calendar: Calendar
) -> DataFrame:
    """Keep records with a numeric value and a `period` in one of the calendar's years."""
    in_range = parse_and_filter(records, "period", period).where(
        year_of().isin(calendar.years)
    )
    valid = parse_and_filter(in_range, "value", as_number("value"))
    return valid.select("record_id", "indicator", "country", "period", "value")


def clean_indicator_records(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = CALENDAR,
    expand_years: bool = False,
) -> DataFrame:
    """Keep the first valid value per indicator, country and period.

    Year-only periods are kept as is, or exploded into months when `expand_years` is set.
    """
    period = coalesce(
        parse_month_label("period_raw", _MONTH_LABELS), parse_plain_year("period_raw")
    )
    valid = _filter_valid_records(
        read_table(spark, data_dir, INDICATOR_RECORDS), period, calendar
    )
    is_month = col("period").contains("-")
    if expand_years:
        valid = valid.where(is_month).unionByName(
            explode_years_to_months(valid.where(~is_month), "period")
        )
    keys = ["indicator", "country", "period"]
    date_parts = calendar_parts(when(is_month, col("period")))
    return keep_first(valid, keys, ["record_id"]).select(*keys, *date_parts, "value")


def combine_indicators(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Pivot the five indicators to one row per country and month with a CPI value.

    Monthly indicators use the first valid value ingested. GDP uses the latest revision for the
    month's year and is never forward-filled across years.
    """
    is_gdp = col("indicator") == "gdp"
    period = when(is_gdp, parse_month_label("period_raw", [YEAR_LABEL])).otherwise(
        parse_month_label("period_raw", _MONTH_LABELS)
    )
    records = read_table(spark, data_dir, INDICATOR_RECORDS).where(isnotnull("country"))
    aggregations = []
    for indicator, measure in INDICATORS.items():
        agg_func = max_by if measure == _GDP else min_by
        aggregations.append(
            agg_func(
                "value", when(col("indicator") == indicator, col("record_id"))
            ).alias(measure)
        )
    return (
        _filter_valid_records(records, period, calendar)
        .groupBy("country", "period")
        .agg(*aggregations)
        .select("country", "period", *calendar_parts(), *MACRO_MEASURES)
        .withColumn(_GDP, F.max(_GDP).over(Window.partitionBy("country", "year")))
        .where(isnotnull(_CPI))
    )


def expand_gdp_to_month_grid(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Expand annual GDP to one row per country and calendar month, using the latest revision for each year."""
    records = read_table(spark, data_dir, INDICATOR_RECORDS)
    gdp = records.where((col("indicator") == "gdp") & isnotnull("country"))
    yearly = _filter_valid_records(
        gdp, parse_month_label("period_raw", [YEAR_LABEL]), calendar
    ).select(
        "record_id",
        "country",
        substring("period", 1, 4).alias("year"),
        col("value").alias(_GDP),
    )
    monthly = explode_years_to_months(
        keep_last(yearly, ["country", "year"], ["record_id"]).repartition("country"),
        "year",
    )
    grid = fill_missing_months(monthly, ["country"], _GDP, calendar)
    return grid.select(
        "country", translate("period", "-", "M").alias("period_raw"), _GDP
    )


def expand_year_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record with a year-only period into twelve monthly rows, keeping all revisions."""
    records = read_table(spark, data_dir, INDICATOR_RECORDS).select(
        "record_id",
        "indicator",
        "country",
        parse_plain_year("period_raw").alias("year"),
        as_number("value").alias("value"),
    )
    monthly = explode_years_to_months(
        records.where(isnotnull("year")).distinct(), "year"
    )
    return monthly.select("record_id", "indicator", "country", "period", "value")


def fill_indicator_gaps(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Expand each listed economy's series to all calendar months and forward-fill missing values."""
    series = SeriesWindow(["indicator", "country_name"])
    records = parse_indicator_records(
        read_table(spark, data_dir, INDICATOR_RECORDS), calendar
    ).drop("extracted_at")
    deduplicated = keep_first(
        records, [*series.by, "period"], ["record_id"]
    ).repartition("country_name")
    filled = fill_missing_months(
        deduplicated, series.by, "value", calendar
    ).withColumns(
        {
            "value": series.forward_fill("value"),
            "source_period": series.forward_fill(
                when(isnotnull("value"), col("period"))
            ),
        }
    )
    joined = filled.join(read_table(spark, data_dir, ECONOMIES), "country_name")
    return joined.select(
        "indicator", "country_code", "period", "value", "source_period"
    )
