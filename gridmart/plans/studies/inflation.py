"""H2: test whether electricity prices are correlated with inflation and exchange rates."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from gridmart.functions.periods import Calendar
from gridmart.functions.significance import (
    SIGNIFICANCE_LEVEL,
    direction,
    significance_mark,
)
from gridmart.model import (
    CALENDAR,
    HOME_ECONOMY,
    INDUSTRIAL_SECTOR,
    MEASURES,
    TOTAL_SECTOR,
)
from gridmart.operators.correlation import (
    correlation_matrix,
    round_correlation,
    pearson_test,
    rolling_correlation,
)
from gridmart.operators.joins import full_join_series
from gridmart.operators.regression import (
    fit_line,
    fit_fixed_effects,
    regression_summary,
    residual_diagnostics,
)
from gridmart.operators.series import peak_period
from gridmart.plans.reports.prices import monthly_fx_vs_price
from gridmart.plans.studies.panels import (
    ECONOMY_KEY,
    NOT_SUPPORTED,
    PARTIAL,
    SUPPORTED,
    FindingAggregates,
    join_home_price,
    monthly_series,
    read_retail_sector,
    with_verdict,
)
from gridmart.schema import FACT_MACRO, FACT_RETAIL
from gridmart.sources.tables import read_table

_PRICE, _CPI = "price_cents_kwh", "cpi_pct_yoy"
# Thresholds for a strong or moderate correlation between price and exchange rate.
_STRONG, _MODERATE = 0.5, 0.3


def _join_domestic_price_and_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    prices_df = read_retail_sector(spark, data_dir, TOTAL_SECTOR).select(
        *FACT_MACRO.key, _PRICE
    )
    inflation_df = read_table(spark, data_dir, FACT_MACRO).select(*FACT_MACRO.key, _CPI)
    return full_join_series(prices_df, inflation_df, ECONOMY_KEY, "period").dropna(
        subset=[_PRICE, _CPI]
    )


def _comovement_verdict(tally: FindingAggregates) -> Column:
    is_mostly_positive = tally.positive(Fraction(5, 8))
    return (
        when(is_mostly_positive & tally.significant(Fraction(1, 2)), SUPPORTED)
        .when(is_mostly_positive & tally.significant(Fraction(1, 4)), PARTIAL)
        .otherwise(NOT_SUPPORTED)
    )


def price_cpi_comovement(
    spark: SparkSession, data_dir: str, home: str = HOME_ECONOMY
) -> DataFrame:
    """Correlate each economy's inflation with the home economy's all-sector price.

    Provided at least 5/8 of the correlations are positive, the verdict is supported if at least half
    of all correlations are significant, or partial if at least a quarter are.
    """
    results_df = pearson_test(
        join_home_price(spark, data_dir, TOTAL_SECTOR, _CPI, home),
        ECONOMY_KEY,
        "price",
        _CPI,
    )
    labelled_df = results_df.withColumns(
        {"direction": direction("r"), "significance": significance_mark("p")}
    )
    return with_verdict(labelled_df, _comovement_verdict)


def rolling_price_cpi_correlation(
    spark: SparkSession, data_dir: str, home: str = HOME_ECONOMY, months: int = 12
) -> DataFrame:
    """Compute the rolling correlation of each economy's inflation with the home price over paired observations."""
    pairs_df = join_home_price(spark, data_dir, TOTAL_SECTOR, _CPI, home)
    return rolling_correlation(pairs_df, monthly_series(), "price", _CPI, months)


def peak_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each economy's industrial price and inflation peak in the same month. Ties use the earliest month."""
    peaks_df = (
        read_retail_sector(spark, data_dir, INDUSTRIAL_SECTOR)
        .groupBy(*ECONOMY_KEY)
        .agg(
            peak_period(_PRICE).alias("price_peak_period"),
            F.max(_PRICE).alias("peak_price"),
            peak_period(_CPI).alias("cpi_peak_period"),
            F.max(_CPI).alias("peak_cpi"),
        )
    )
    return peaks_df.withColumn(
        "same_month", col("price_peak_period") == col("cpi_peak_period")
    )


def price_cpi_regression(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Regress each economy's all-sector price on its inflation, with tests, confidence intervals and goodness of fit."""
    return regression_summary(
        _join_domestic_price_and_inflation(spark, data_dir),
        ECONOMY_KEY,
        _CPI,
        _PRICE,
        confidence=confidence,
    )


def price_cpi_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each economy's price regression for residual autocorrelation, residual normality and conditioning."""
    return residual_diagnostics(
        _join_domestic_price_and_inflation(spark, data_dir),
        monthly_series(),
        _CPI,
        _PRICE,
    )


def controlled_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on inflation per sector with economy fixed effects, controlling for unemployment and log FX rate."""
    facts_df = read_table(spark, data_dir, FACT_RETAIL).where(
        col("exchange_rate_lcu_usd") > 0
    )
    panel_df = facts_df.withColumn("log_fx", log("exchange_rate_lcu_usd"))
    coefficient_names = {
        _CPI: "cpi_coef",
        "unemployment_rate": "unemployment_coef",
        "log_fx": "log_fx_coef",
    }
    fits_df = fit_fixed_effects(
        panel_df, ["sector_id"], "country_code", coefficient_names, _PRICE
    )
    return fits_df.withColumnRenamed("entity_count", "economy_count")


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each economy's correlation matrix of the eight measures, using all-sector months with none missing."""
    # Repartition first: the partial aggregates for 28 pairs are larger than a task's few rows per economy.
    retail_df = read_retail_sector(spark, data_dir, TOTAL_SECTOR).repartition(
        *ECONOMY_KEY
    )
    return correlation_matrix(retail_df, ECONOMY_KEY, MEASURES)


def fx_price_verdict(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Regress each economy's price on its exchange rate and classify the correlation. Pegged rates cannot be tested."""
    monthly_df = monthly_fx_vs_price(spark, data_dir, calendar)
    fits_df = fit_line(
        monthly_df, ECONOMY_KEY, "avg_exchange_rate", "avg_price_cents_kwh"
    )
    r = round_correlation("r")
    verdict = (
        when(r.isNull(), "no test")
        .when(r > _STRONG, "strong")
        .when(r > _MODERATE, "moderate")
        .when(r < -_MODERATE, "reversed")
        .otherwise(NOT_SUPPORTED)
    )
    return fits_df.withColumns(
        {"is_significant": col("p") < SIGNIFICANCE_LEVEL, "verdict": verdict}
    )
