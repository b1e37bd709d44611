"""H4: detect anomalous months and count the indicators that are anomalous at the same time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from gridmart.functions.periods import Calendar
from gridmart.model import CALENDAR, TOTAL_SECTOR
from gridmart.operators.anomalies import (
    ANOMALY_LIMIT,
    exceeds,
    flag_simultaneous,
    standardize,
)
from gridmart.operators.profiling import aggregate_per_column
from gridmart.operators.reshape import rows_of, pivot_wide
from gridmart.plans.studies.panels import (
    ECONOMY_KEY,
    NOT_SUPPORTED,
    PARTIAL,
    SUPPORTED,
    monthly_series,
    read_retail_sector,
)
from gridmart.schema import FACT_RETAIL
from gridmart.sources.tables import read_table

# Maps each monitored indicator to its z-score column.
Z_SCORE_COLUMNS = {
    "price_cents_kwh": "z_price",
    "cpi_pct_yoy": "z_cpi",
    "industrial_prod_usd": "z_production",
    "unemployment_rate": "z_unemployment",
}
CROSS_SECTOR_MEASURES = (
    "price_cents_kwh",
    "cpi_pct_yoy",
    "industrial_prod_usd",
    "retail_sales_mwh",
)
SHOCK_WINDOW = Calendar("2022-06", "2022-08")

# An indicator needs more than ten non-null values to get z-scores.
_MIN_OBSERVATIONS = 11
# Cross-sector means have floating-point error, so treat a series with a relative deviation this small as constant.
_CONSTANT_SERIES_TOLERANCE = 1e-9
# An average maximum absolute z-score above this counts as partial support, even within the anomaly limit.
_ELEVATED_Z_THRESHOLD = 1.5


def _monthly_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = standardize(
        read_retail_sector(spark, data_dir, TOTAL_SECTOR),
        monthly_series(),
        Z_SCORE_COLUMNS,
        _MIN_OBSERVATIONS,
    )
    return scored.select(*ECONOMY_KEY, "period", *Z_SCORE_COLUMNS.values())


def usable_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per economy which indicators can be standardized: non-constant series with more than ten values."""
    aggregations = {
        "value_count": count,
        "varies": lambda name: coalesce(F.min(name) < F.max(name), lit(False)),
    }
    stats = aggregate_per_column(
        read_retail_sector(spark, data_dir, TOTAL_SECTOR),
        ECONOMY_KEY,
        list(Z_SCORE_COLUMNS),
        aggregations,
    )
    is_usable = (col("value_count") >= _MIN_OBSERVATIONS) & col("varies")
    return stats.withColumnRenamed("column_name", "measure").withColumn(
        "is_usable", is_usable
    )


def impute_indicator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score inputs per economy and month, with nulls imputed using the economy's mean."""
    series = monthly_series()
    return read_retail_sector(spark, data_dir, TOTAL_SECTOR).select(
        *ECONOMY_KEY,
        "period",
        sum(isnull(measure).cast("int") for measure in Z_SCORE_COLUMNS).alias(
            "gap_count"
        ),
        *(series.mean_filled(measure).alias(measure) for measure in Z_SCORE_COLUMNS),
    )


def simultaneous_anomalies(
    spark: SparkSession, data_dir: str, limit: float = ANOMALY_LIMIT
) -> DataFrame:
    """Standardize price, inflation, production and unemployment per economy and flag months with multiple anomalies."""
    return flag_simultaneous(
        _monthly_z_scores(spark, data_dir), list(Z_SCORE_COLUMNS.values()), limit
    )


def zscore_heatmap(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Pivot z-scores to one row per economy and usable indicator, with one column per calendar month."""
    unpivoted_scores = rows_of(
        {"measure": lit(measure), "z": col(z_column)}
        for measure, z_column in Z_SCORE_COLUMNS.items()
    )
    non_null_scores = (
        _monthly_z_scores(spark, data_dir)
        .select(*ECONOMY_KEY, "period", unpivoted_scores)
        .where(isnotnull("z"))
    )
    month_columns = {
        period: f"m{period.replace('-', '_')}" for period in calendar.periods
    }
    return pivot_wide(
        non_null_scores, [*ECONOMY_KEY, "measure"], "period", month_columns, "z", F.max
    )


def anomaly_window_test(
    spark: SparkSession,
    data_dir: str,
    window: Calendar = SHOCK_WINDOW,
    limit: float = ANOMALY_LIMIT,
) -> DataFrame:
    """Test whether the months in `window` are anomalous relative to each economy's full history.

    The hypothesis is supported if the average `max_abs_z` exceeds `limit` and each month has at least two anomalies.
    """
    in_window = window.contains()
    window_stats = (
        simultaneous_anomalies(spark, data_dir, limit)
        .groupBy(*ECONOMY_KEY)
        .agg(
            count_if(in_window).cast("int").alias("window_months"),
            avg(when(in_window, col("max_abs_z"))).alias("avg_max_z"),
            F.min(when(in_window, col("anomaly_count"))).alias("min_anomalies"),
        )
    )
    verdict = (
        when(exceeds("avg_max_z", limit) & (col("min_anomalies") >= 2), SUPPORTED)
        .when(exceeds("avg_max_z", _ELEVATED_Z_THRESHOLD), PARTIAL)
        .otherwise(NOT_SUPPORTED)
    )
    return window_stats.withColumn("verdict", verdict)


def anomaly_periods(
    spark: SparkSession, data_dir: str, limit: float = ANOMALY_LIMIT
) -> DataFrame:
    """List per economy and measure the months whose cross-sector mean has a z-score beyond `limit`."""
    means = (avg(measure).alias(measure) for measure in CROSS_SECTOR_MEASURES)
    monthly = (
        read_table(spark, data_dir, FACT_RETAIL)
        .groupBy(*ECONOMY_KEY, "period")
        .agg(*means)
    )
    z_columns = {measure: f"z_{measure}" for measure in CROSS_SECTOR_MEASURES}
    unpivoted_scores = rows_of(
        {"measure": lit(measure), "value": col(measure), "z": col(z_column)}
        for measure, z_column in z_columns.items()
    )
    scored = standardize(
        monthly, monthly_series(), z_columns, flat=_CONSTANT_SERIES_TOLERANCE
    ).select(*ECONOMY_KEY, "period", unpivoted_scores)
    return scored.where(exceeds("z", limit)).select(
        *ECONOMY_KEY, "measure", "period", "value", "z"
    )
