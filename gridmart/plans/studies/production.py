"""H1: test whether industrial production falls as electricity prices rise."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when

from gridmart.functions.periods import Calendar
from gridmart.functions.significance import direction, significance_mark
from gridmart.model import CALENDAR, HOME_ECONOMY, INDUSTRIAL_SECTOR, MACRO_MEASURES
from gridmart.operators.correlation import (
    best_lag,
    round_correlation,
    pearson_and_spearman_test,
)
from gridmart.operators.regression import (
    fit_line,
    with_fitted_values,
    compute_trend_line,
)
from gridmart.operators.reshape import rows_of
from gridmart.operators.series import SeriesWindow
from gridmart.plans.reports.prices import quarterly_production_vs_sales
from gridmart.plans.studies.panels import (
    ECONOMY_KEY,
    NOT_SUPPORTED,
    PARTIAL,
    SUPPORTED,
    FindingAggregates,
    join_home_price,
    monthly_series,
    with_verdict,
)
from gridmart.schema import DIM_COUNTRY, FACT_MACRO
from gridmart.sources.tables import read_table

_PRODUCTION = "industrial_prod_usd"
_MIN_PAIRS = 5
# A quarterly correlation is classified as weak unless its absolute value exceeds this threshold.
_CORRELATION_THRESHOLD = 0.5


def _price_production_pairs(spark: SparkSession, data_dir: str, home: str) -> DataFrame:
    return join_home_price(spark, data_dir, INDUSTRIAL_SECTOR, _PRODUCTION, home)


def _high_income_verdict(tally: FindingAggregates) -> Column:
    min_share = Fraction(3, 5)
    return when(
        tally.negative(min_share) & tally.significant(min_share), SUPPORTED
    ).otherwise("not fully supported")


def _all_economies_verdict(tally: FindingAggregates) -> Column:
    majority_share = Fraction(5, 8)
    minority_share = Fraction(3, 8)
    is_supported = tally.negative(majority_share) & tally.significant(minority_share)
    return (
        when(is_supported, SUPPORTED)
        .when(tally.negative(minority_share), PARTIAL)
        .otherwise(NOT_SUPPORTED)
    )


def price_production_high_income(
    spark: SparkSession,
    data_dir: str,
    home: str = HOME_ECONOMY,
    income_group: str = "High",
) -> DataFrame:
    """Compute Pearson and Spearman correlations of production with the home industrial price for one income group.

    The verdict is supported if at least 3/5 of the Pearson correlations are negative and at least 3/5 are significant.
    """
    countries_df = read_table(spark, data_dir, DIM_COUNTRY).where(
        col("income_group") == income_group
    )
    pairs_df = _price_production_pairs(spark, data_dir, home).join(
        countries_df, ECONOMY_KEY, "left_semi"
    )
    results_df = pearson_and_spearman_test(
        pairs_df, monthly_series(), "price", _PRODUCTION, _MIN_PAIRS
    )
    labelled_df = results_df.withColumn("significance", significance_mark("pearson_p"))
    return with_verdict(
        labelled_df, _high_income_verdict, FindingAggregates("pearson_r", "pearson_p")
    )


def price_production_all(
    spark: SparkSession, data_dir: str, home: str = HOME_ECONOMY
) -> DataFrame:
    """Correlate each economy's production with the home industrial price.

    The verdict is supported if at least 5/8 of the correlations are negative and at least 3/8 are
    significant. Otherwise, it is partial if at least 3/8 are negative.
    """
    fits_df = fit_line(
        _price_production_pairs(spark, data_dir, home),
        ECONOMY_KEY,
        "price",
        _PRODUCTION,
    ).where(col("n") >= _MIN_PAIRS)
    labels = direction("r").alias("direction"), significance_mark("p").alias(
        "significance"
    )
    return with_verdict(
        fits_df.select(*ECONOMY_KEY, "n", "r", "p", "slope", *labels),
        _all_economies_verdict,
    )


def price_production_best_lag(
    spark: SparkSession, data_dir: str, home: str = HOME_ECONOMY, longest_lag: int = 3
) -> DataFrame:
    """Find the lag at which each economy's production changes correlate most strongly with home price changes.

    The verdict applies the same rule as `price_production_all` to each economy's best lag.
    """
    best_lag_df = best_lag(
        _price_production_pairs(spark, data_dir, home),
        monthly_series(),
        "price",
        _PRODUCTION,
        range(longest_lag + 1),
    )
    return with_verdict(best_lag_df, _all_economies_verdict)


def production_trend_lines(
    spark: SparkSession, data_dir: str, home: str = HOME_ECONOMY, points: int = 100
) -> DataFrame:
    """Return plot points for each economy's least squares regression of production on the home industrial price."""
    trend_df = compute_trend_line(
        _price_production_pairs(spark, data_dir, home),
        ECONOMY_KEY,
        "price",
        _PRODUCTION,
        points,
        _MIN_PAIRS,
    )
    return trend_df.withColumnRenamed(_PRODUCTION, "fitted_production")


def quarterly_correlation_verdict(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Classify the correlation between each economy's own quarterly industrial price and its production."""
    quarterly_df = quarterly_production_vs_sales(spark, data_dir, calendar)
    fits_df = fit_line(
        quarterly_df,
        ECONOMY_KEY,
        "avg_industrial_prod",
        "avg_price_cents_kwh",
        least_pairs=2,
    )
    r = round_correlation("r")
    verdict = (
        when(r > _CORRELATION_THRESHOLD, SUPPORTED)
        .when(r < -_CORRELATION_THRESHOLD, "reversed")
        .otherwise("weak")
    )
    return fits_df.select(*ECONOMY_KEY, "n", "r", "slope", verdict.alias("verdict"))


def quarterly_price_trend(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return each economy's quarterly production and industrial price, with the fitted price from its trend line."""
    x = "avg_industrial_prod"
    y = "avg_price_cents_kwh"
    quarterly_df = quarterly_production_vs_sales(spark, data_dir, calendar).select(
        *ECONOMY_KEY, "year", "quarter_label", x, y
    )
    return with_fitted_values(
        quarterly_df, SeriesWindow(ECONOMY_KEY, "year"), x, y, "fitted_price"
    )


def monthly_percent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change from the previous non-null observation in each indicator series.

    The windows run before the fact table is unpivoted, so all five indicators share one shuffle.
    """
    window = monthly_series()
    lag_columns = {}
    for measure in MACRO_MEASURES:
        lag_columns[f"{measure}_value"] = window.last_known_before(measure)
        lag_columns[f"{measure}_period"] = window.last_known_before(
            when(isnotnull(measure), col("period"))
        )
    unpivot_expr = rows_of(
        {
            "measure": lit(measure),
            "previous_period": col(f"{measure}_period"),
            "value": col(measure),
            "change_pct": (try_divide(measure, f"{measure}_value") - 1) * 100,
        }
        for measure in MACRO_MEASURES
    )
    changes_df = (
        read_table(spark, data_dir, FACT_MACRO)
        .withColumns(lag_columns)
        .select(*ECONOMY_KEY, "period", unpivot_expr)
    )
    observed_df = changes_df.where(isnotnull("value"))
    return observed_df.select(
        *ECONOMY_KEY, "measure", "period", "previous_period", "value", "change_pct"
    )
