"""H3: test whether generation is shifting to renewables and whether that is associated with lower inflation volatility.

Net generation can be negative, so totals use exact sums: values that cancel out must sum to exactly 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when, zeroifnull

from gridmart.functions.exact import exact_sum, percent
from gridmart.functions.periods import year_of, year_quarter
from gridmart.functions.significance import SIGNIFICANCE_LEVEL, correlation_p_value
from gridmart.model import OTHER_FUEL, TOTAL_SECTOR
from gridmart.operators.correlation import (
    MIN_COMPUTED_RANGE,
    CORRELATION_DECIMALS,
    pearson,
)
from gridmart.operators.joins import full_join_series
from gridmart.operators.series import SeriesWindow
from gridmart.plans.studies.panels import (
    ECONOMY_KEY,
    NOT_SUPPORTED,
    PARTIAL,
    SUPPORTED,
    monthly_series,
    read_retail_sector,
)
from gridmart.schema import FACT_GENERATION
from gridmart.sources.tables import read_table

# Fuel categories in the energy mix. Any unlisted category maps to OTHER_FUEL.
CATEGORIES = ("Fossil", "Nuclear", "Renewable", OTHER_FUEL)
VOLATILITY_MONTHS = 6

_MIN_MONTHS = 3


def _sum_generation(condition: Column | None = None) -> Column:
    """Sum generation over rows matching the optional `condition`, treating nulls as 0. Return null if none match."""
    generation = zeroifnull("net_generation_mwh")
    return exact_sum(generation if condition is None else when(condition, generation))


def _generation_by_category(
    spark: SparkSession, data_dir: str, time_bucket: Column, bucket_name: str
) -> DataFrame:
    """Sum generation per economy and time bucket into `total` and one lowercase-named column per category."""
    category = when(
        col("fuel_category").isin(*CATEGORIES), col("fuel_category")
    ).otherwise(OTHER_FUEL)
    facts_df = read_table(spark, data_dir, FACT_GENERATION).withColumns(
        {bucket_name: time_bucket, "category": category}
    )
    totals_df = facts_df.groupBy(*ECONOMY_KEY, bucket_name, "category").agg(
        _sum_generation().alias("sum")
    )
    pivot_exprs = {
        name.lower(): F.max(when(col("category") == name, col("sum")))
        for name in CATEGORIES
    }
    columns = (zeroifnull(expr).alias(name) for name, expr in pivot_exprs.items())
    return totals_df.groupBy(*ECONOMY_KEY, bucket_name).agg(
        *columns, exact_sum("sum").alias("total")
    )


def quarterly_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel category's percentage of generation per economy and quarter."""
    shares = (
        percent(name, "total").alias(f"{name}_pct")
        for name in map(str.lower, CATEGORIES)
    )
    return _generation_by_category(spark, data_dir, year_quarter(), "quarter").select(
        *ECONOMY_KEY, "quarter", *shares
    )


def yearly_energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's yearly generation by fuel category, with renewables as a percentage of the total."""
    renewable_pct = when(col("total") > 0, percent("renewable", "total")).otherwise(0.0)
    yearly_df = _generation_by_category(spark, data_dir, year_of(), "year")
    return yearly_df.withColumn("renewable_pct", renewable_pct).drop("total")


def _monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, FACT_GENERATION)
        .groupBy(*ECONOMY_KEY, "period")
        .agg(
            _sum_generation().alias("total_generation"),
            percent(_sum_generation(col("is_renewable")), _sum_generation()).alias(
                "renewable_share"
            ),
            percent(
                _sum_generation(col("fuel_category") == "Fossil"), _sum_generation()
            ).alias("fossil_share"),
        )
    )


def _mean_share(share: Column) -> Column:
    """Average `share` to 2 decimal places, removing floating-point error first so exact ties round away from zero."""
    return F.round(F.round(avg(share), CORRELATION_DECIMALS), 2)


def yearly_mean_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each economy's monthly renewable and fossil shares by year. H3 measures the shift on these means."""
    means = (
        _mean_share(col(share)).alias(share)
        for share in ("renewable_share", "fossil_share")
    )
    return (
        _monthly_shares(spark, data_dir)
        .groupBy(*ECONOMY_KEY, year_of().alias("year"))
        .agg(*means)
    )


def monthly_energy_mix(
    spark: SparkSession, data_dir: str, volatility_months: int = VOLATILITY_MONTHS
) -> DataFrame:
    """Return each economy's monthly renewable and fossil shares, with inflation and its rolling standard deviation."""
    inflation_df = (
        read_retail_sector(spark, data_dir, TOTAL_SECTOR)
        .select(*ECONOMY_KEY, "period", "cpi_pct_yoy")
        .dropna()
    )
    joined_df = full_join_series(
        _monthly_shares(spark, data_dir), inflation_df, ECONOMY_KEY, "period"
    )
    # Partition by `has_cpi` so months with no inflation value do not count toward the rolling window.
    volatility = SeriesWindow([*ECONOMY_KEY, "has_cpi"]).rolling_deviation(
        "cpi_pct_yoy", volatility_months
    )
    volatility_df = joined_df.withColumn(
        "has_cpi", isnotnull("cpi_pct_yoy")
    ).withColumn("cpi_volatility", volatility)
    return volatility_df.where("in_left").drop("in_left", "has_cpi")


def _endpoint_change(share: str) -> Column:
    """Compute the last year's mean share minus the first year's, rounding each to 2 decimal places first."""
    first_mean, last_mean = (
        _mean_share(when(year_of() == col(year), col(share)))
        for year in ("first_year", "last_year")
    )
    return F.round(last_mean - first_mean, 2)


def mix_shift_test(
    spark: SparkSession, data_dir: str, volatility_months: int = VOLATILITY_MONTHS
) -> DataFrame:
    """Test per economy whether the renewable share increased and is negatively correlated with inflation volatility.

    The verdict is supported if both hold and the correlation is significant, or partial if only the increase holds.
    """
    economy_window = monthly_series().whole
    monthly_df = monthly_energy_mix(spark, data_dir, volatility_months).withColumns(
        {
            "first_year": F.min(year_of()).over(economy_window),
            "last_year": F.max(year_of()).over(economy_window),
            "is_tested": isnotnull("renewable_share") & isnotnull("cpi_volatility"),
        }
    )

    def correlate(share: str, measure: str) -> Column:
        tested_share = when(col("is_tested"), col(share))
        return when(
            count(tested_share) >= _MIN_MONTHS,
            pearson(tested_share, measure, MIN_COMPUTED_RANGE),
        )

    metrics = {
        "r_renewable_cpi": correlate("renewable_share", "cpi_pct_yoy"),
        "r_fossil_volatility": correlate("fossil_share", "cpi_volatility"),
        "renewable_change": _endpoint_change("renewable_share"),
        "fossil_change": _endpoint_change("fossil_share"),
    }
    results_df = monthly_df.groupBy(*ECONOMY_KEY).agg(
        count_if("is_tested").alias("n"),
        correlate("renewable_share", "cpi_volatility").alias("r_renewable_volatility"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    r = col("r_renewable_volatility")
    renewables_increased = col("renewable_change") > 0
    is_significant_negative = (r < 0) & (col("p") < SIGNIFICANCE_LEVEL)
    verdict = (
        when(renewables_increased & is_significant_negative, SUPPORTED)
        .when(renewables_increased, PARTIAL)
        .otherwise(NOT_SUPPORTED)
    )
    p = correlation_p_value(r, "n").alias("p")
    return results_df.select(*ECONOMY_KEY, "n", r, p, *metrics).withColumn(
        "verdict", verdict
    )
