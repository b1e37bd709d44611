"""Z-score standardization and anomaly detection for time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    sqrt,
    var_pop,
    when,
)

from gridmart.functions.text import ColumnOrName
from gridmart.operators.series import SeriesWindow

# A value more than this many standard deviations from the mean is an anomaly.
ANOMALY_LIMIT = 2.0
# A series with two distinct values can score exactly at a threshold; rounding error must not push it over.
_FLOAT_TOLERANCE = 1e-11


def exceeds(score: ColumnOrName, threshold: float) -> Column:
    """Return whether the absolute score is strictly greater than `threshold`."""
    return F.abs(score) > threshold + _FLOAT_TOLERANCE


def standardize(
    df: DataFrame,
    series: SeriesWindow,
    score_cols: Mapping[str, str],
    min_values: int = 1,
    flat: float = 0.0,
) -> DataFrame:
    """Add a z-score column for each entry in `score_cols`, which maps input names to output names.

    Nulls are imputed with the series mean: they score 0 and count towards the population standard
    deviation. Scores are null for an entire series if it has fewer than `min_values` non-null values,
    is constant, or has a standard deviation of at most `flat` times its absolute mean.
    """
    window = series.whole
    row_count = count("*").over(window)

    def compute_z_score(name: str) -> Column:
        value_count = count(name).over(window)
        mean = avg(name).over(window)
        stddev = sqrt(var_pop(name).over(window) * value_count / row_count)
        has_variance = (F.min(name).over(window) < F.max(name).over(window)) & (
            stddev > flat * F.abs(mean)
        )
        return when(
            (value_count >= min_values) & has_variance,
            coalesce(col(name) - mean, lit(0.0)) / stddev,
        )

    return df.withColumns(
        {alias: compute_z_score(name) for name, alias in score_cols.items()}
    )


def flag_simultaneous(
    df: DataFrame, score_cols: Sequence[str], threshold: float = ANOMALY_LIMIT
) -> DataFrame:
    """Add the `max_abs_z`, `anomaly_count` and `is_simultaneous` columns.

    A row is flagged when at least two, and at least half (rounded down), of its non-null scores are anomalies.
    """
    anomaly_count = sum(
        when(exceeds(score, threshold), 1).otherwise(0) for score in score_cols
    )
    non_null_count = sum(isnotnull(score).cast("int") for score in score_cols)
    return df.withColumns(
        {
            "max_abs_z": array_max(array(*map(F.abs, score_cols))),
            "anomaly_count": anomaly_count,
            "is_simultaneous": anomaly_count
            >= greatest(lit(2), floor(non_null_count / 2)),
        }
    )
