"""Grouped correlations, computed from mergeable moments in a single pass for any number of groups."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    inline_outer,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    regr_count,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from gridmart.functions.significance import correlation_p_value
from gridmart.functions.text import ColumnOrName, column
from gridmart.operators.reshape import rows_of
from gridmart.operators.series import SeriesWindow

# Correlations that agree to this many decimal places differ only by floating-point error.
CORRELATION_DECIMALS = 12
# For derived values such as percentages and deviations, a range below this is rounding error on a constant.
MIN_COMPUTED_RANGE = 1e-9
_FLOAT_TOLERANCE = 1e-14


def pearson_from_moments(
    co_moment: Column, x_moment: Column, y_moment: Column
) -> Column:
    """Compute Pearson's r from second moments; null on zero variance. Snaps to -1, 0 or 1 within tolerance."""
    r = try_divide(co_moment, sqrt(x_moment) * sqrt(y_moment))
    return (
        when(F.abs(r) > 1 - _FLOAT_TOLERANCE, signum(r))
        .when(F.abs(r) < _FLOAT_TOLERANCE, 0.0)
        .otherwise(r)
    )


def round_correlation(r: ColumnOrName) -> Column:
    """Round a correlation for threshold comparisons, since short series with ties can hit a threshold exactly."""
    return F.round(r, CORRELATION_DECIMALS)


def pearson(x: ColumnOrName, y: ColumnOrName, min_range: float = 0.0) -> Column:
    """Return an aggregate expression for Pearson's r over complete pairs (both values non-null).

    The result is null if either variable's range is at most `min_range`. Spark's `corr` fails or
    returns floating-point noise on a constant series, such as a pegged exchange rate.
    """
    x, y = when(isnotnull(y), column(x)), when(isnotnull(x), column(y))
    both_vary = least(F.max(x) - F.min(x), F.max(y) - F.min(y)) > min_range
    return when(
        both_vary, pearson_from_moments(covar_pop(x, y), var_pop(x), var_pop(y))
    )


def pearson_test(
    df: DataFrame, by: Sequence[str], x: str, y: str, min_pairs: int = 5
) -> DataFrame:
    """Return `n`, Pearson's `r` and two-sided `p` for each group with at least `min_pairs` complete pairs."""
    return (
        df.where(isnotnull(x) & isnotnull(y))
        .groupBy(*by)
        .agg(count("*").alias("n"), pearson(x, y).alias("r"))
        .where(col("n") >= min_pairs)
        .withColumn("p", correlation_p_value("r", "n"))
    )


def pearson_and_spearman_test(
    df: DataFrame, series: SeriesWindow, x: str, y: str, min_pairs: int = 5
) -> DataFrame:
    """Return `n` and the Pearson and Spearman r and p for each series with at least `min_pairs` complete pairs."""
    return (
        df.where(isnotnull(x) & isnotnull(y))
        .withColumns(
            {"_x_rank": series.average_rank(x), "_y_rank": series.average_rank(y)}
        )
        .groupBy(*series.by)
        .agg(
            count("*").alias("n"),
            pearson(x, y).alias("pearson_r"),
            pearson("_x_rank", "_y_rank").alias("spearman_r"),
        )
        .where(col("n") >= min_pairs)
        .select(
            *series.by,
            "n",
            "pearson_r",
            correlation_p_value("pearson_r", "n").alias("pearson_p"),
            "spearman_r",
            correlation_p_value("spearman_r", "n").alias("spearman_p"),
        )
    )


def rolling_correlation(
    df: DataFrame, series: SeriesWindow, x: str, y: str, window_size: int
) -> DataFrame:
    """Return `window_start` and `r` over the trailing `window_size` complete pairs; null until the window is full.

    Spark recomputes sliding window aggregates for every row, outside whole-stage codegen. The window
    therefore only collects its few pairs, and a hash aggregate correlates them without another shuffle.
    """
    window_start = series.previous(series.order, window_size - 1)
    window_pairs = when(
        window_start.isNotNull(),
        collect_list(struct(x, y)).over(series.trailing(window_size)),
    )
    keys = [*series.by, series.order, "window_start"]
    return (
        df.where(isnotnull(x) & isnotnull(y))
        .withColumns({"window_start": window_start, "_pairs": window_pairs})
        .select(*keys, inline_outer("_pairs"))
        .groupBy(*keys)
        .agg(pearson(x, y).alias("r"))
    )


def best_lag(
    df: DataFrame,
    series: SeriesWindow,
    x: str,
    y: str,
    lags: Sequence[int] = (0, 1, 2, 3),
    min_pairs: int = 10,
    min_lagged_pairs: int = 5,
) -> DataFrame:
    """For each series, return the lag at which y's percent changes correlate most with x's, with its `r` and `p`.

    Selects the largest absolute r, breaking ties by smallest lag. A series with no nonzero r defaults to
    lag 0, r 0 and p 1. All lags are evaluated using the single shuffle that sorts the series.
    """
    pct_change_df = df.where(isnotnull(x) & isnotnull(y)).select(
        *series.by,
        series.order,
        count("*").over(series.whole).alias("_pairs"),
        series.percent_change(x).alias("_x"),
        series.percent_change(y).alias("_y"),
    )
    # Rows with a null change get their own window partition, so lags skip them without dropping their group.
    lag_window = SeriesWindow([*series.by, "_usable"], series.order)
    shifted_df = (
        pct_change_df.where(col("_pairs") >= min_pairs)
        .withColumn("_usable", isnotnull("_x") & isnotnull("_y"))
        .withColumns({f"_y{lag}": lag_window.later("_y", lag) for lag in lags})
        .select(
            *series.by,
            when(col("_usable"), col("_x")).alias("_x"),
            rows_of({"lag": lit(lag), "_y": col(f"_y{lag}")} for lag in lags),
        )
    )
    per_lag_df = shifted_df.groupBy(*series.by, "lag").agg(
        regr_count("_y", "_x").alias("n"),
        pearson("_x", "_y", MIN_COMPUTED_RANGE).alias("r"),
    )
    abs_r = F.abs(round_correlation("r"))
    rank_key = when(
        (col("n") >= min_lagged_pairs) & (abs_r > 0), struct(abs_r, -col("lag"))
    )
    best_df = per_lag_df.groupBy(*series.by).agg(
        max_by(struct("lag", "n", "r"), rank_key).alias("best")
    )
    return best_df.select(
        *series.by,
        zeroifnull("best.lag").alias("best_lag"),
        zeroifnull("best.r").alias("r"),
        coalesce(correlation_p_value("best.r", "best.n"), lit(1.0)).alias("p"),
    )


def correlation_matrix(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lower triangle of each group's Pearson correlation matrix, excluding rows with nulls in `columns`."""
    pairs = list(combinations(range(len(columns)), 2))
    moments_df = (
        df.dropna(subset=list(columns))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            array(
                *(when(F.min(name) < F.max(name), var_pop(name)) for name in columns)
            ).alias("_variances"),
            array(*(covar_pop(columns[b], columns[a]) for b, a in pairs)).alias(
                "_covariances"
            ),
        )
    )
    cells_df = moments_df.select(
        *by, "n", "_variances", posexplode("_covariances").alias("_pair", "_covariance")
    )
    col_idx, row_idx = (lit(list(indices))[col("_pair")] for indices in zip(*pairs))
    names = lit(list(columns))
    variances = col("_variances")
    return cells_df.select(
        *by,
        names[row_idx].alias("measure_a"),
        names[col_idx].alias("measure_b"),
        "n",
        pearson_from_moments(
            col("_covariance"), variances[col_idx], variances[row_idx]
        ).alias("r"),
    )
