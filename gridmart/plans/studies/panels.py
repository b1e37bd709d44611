"""Shared helpers for building aligned panel data and computing study verdicts."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, isnotnull

from gridmart.functions.significance import SIGNIFICANCE_LEVEL
from gridmart.operators.series import SeriesWindow
from gridmart.runtime import materialize
from gridmart.schema import FACT_MACRO, FACT_RETAIL
from gridmart.sources.tables import read_table

ECONOMY_KEY = ["country_code"]
SUPPORTED = "supported"
PARTIAL = "partial"
NOT_SUPPORTED = "not supported"

# Correlations are rounded to this many decimal places before their sign is checked.
_SIGN_DECIMALS = 4


def monthly_series() -> SeriesWindow:
    """Return a window partitioned by economy and ordered by period."""
    return SeriesWindow(ECONOMY_KEY)


def read_retail_sector(spark: SparkSession, data_dir: str, sector: str) -> DataFrame:
    """Read retail facts for one sector. The result has at most one row per economy and month."""
    return read_table(spark, data_dir, FACT_RETAIL).where(col("sector_id") == sector)


def join_home_price(
    spark: SparkSession, data_dir: str, sector: str, measure: str, home: str
) -> DataFrame:
    """Join each economy's macro `measure` on period to the home economy's `price` for one sector."""
    home_retail_df = read_retail_sector(spark, data_dir, sector).where(
        col("country_code") == home
    )
    home_price_df = home_retail_df.select(
        "period", col("price_cents_kwh").alias("price")
    ).where(isnotnull("price"))
    panel_df = (
        read_table(spark, data_dir, FACT_MACRO)
        .select("period", *ECONOMY_KEY, measure)
        .where(isnotnull(measure))
    )
    # Safe to broadcast: the fact table's key allows one row per month for a given economy and sector.
    # Shuffling on the low-cardinality period key would skew the whole panel onto a few tasks.
    return panel_df.join(broadcast(home_price_df), "period")


@dataclass(frozen=True)
class FindingAggregates:
    """Aggregate expressions that check whether a minimum share of economies meets a condition."""

    r: str = "r"
    p: str = "p"

    def negative(self, min_share: Fraction) -> Column:
        """Check whether at least `min_share` of economies have a negative correlation."""
        return self._reaches(F.round(self.r, _SIGN_DECIMALS) < 0, min_share)

    def positive(self, min_share: Fraction) -> Column:
        """Check whether at least `min_share` of economies have a positive correlation."""
        return self._reaches(F.round(self.r, _SIGN_DECIMALS) > 0, min_share)

    def significant(self, min_share: Fraction) -> Column:
        """Check whether at least `min_share` of economies have a significant correlation."""
        return self._reaches(col(self.p) < SIGNIFICANCE_LEVEL, min_share)

    @staticmethod
    def _reaches(condition: Column, min_share: Fraction) -> Column:
        return (
            count_if(condition) * min_share.denominator
            >= count("*") * min_share.numerator
        )


def with_verdict(
    results_df: DataFrame,
    rule: Callable[[FindingAggregates], Column],
    tally: FindingAggregates = FindingAggregates(),
) -> DataFrame:
    """Add an overall `verdict` by applying `rule` across all economies. Results are materialized to avoid recomputation."""
    results_df = materialize(results_df)
    return results_df.withColumn("verdict", results_df.agg(rule(tally)).scalar())
