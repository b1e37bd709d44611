"""Window expressions over many short time series.

A series has one row per period, so its length is bounded by the calendar while the number of
series grows with the data. Aggregate to that grain first to avoid skewed window partitions.
All expressions from one `SeriesWindow` share a single shuffle and sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    first,
    lag,
    last,
    lead,
    min_by,
    rank,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from gridmart.functions.text import ColumnOrName, column


class SeriesWindow:
    """Window functions for time series partitioned by `by` and ordered by `order_col`."""

    def __init__(self, by: Sequence[str], order_col: str = "period"):
        self.by = list(by)
        self.order = order_col
        self.ordered = Window.partitionBy(*by).orderBy(order_col)
        self.whole = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a window over the current row and the preceding `window_size - 1` rows."""
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def previous(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value `offset` rows earlier (lag), ignoring gaps in time."""
        return lag(value, offset).over(self.ordered)

    def later(self, value: ColumnOrName, offset: int) -> Column:
        """Return the value `offset` rows later (lead), ignoring gaps in time."""
        return lead(value, offset).over(self.ordered) if offset else column(value)

    def prior(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value exactly `offset` earlier in a numeric order column (e.g. year), or null if absent."""
        return first(value).over(self.ordered.rangeBetween(-offset, -offset))

    def forward_fill(self, value: ColumnOrName) -> Column:
        """Forward-fill nulls with the latest non-null value. Leading nulls remain null."""
        expanding_window = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(value, ignorenulls=True).over(expanding_window)

    def mean_filled(self, value: ColumnOrName) -> Column:
        """Impute nulls with the series mean."""
        return coalesce(value, avg(value).over(self.whole))

    def last_known_before(self, value: ColumnOrName) -> Column:
        """Return the latest non-null value before the current row."""
        preceding_window = self.ordered.rowsBetween(Window.unboundedPreceding, -1)
        return last(value, ignorenulls=True).over(preceding_window)

    def percent_change(self, value: ColumnOrName) -> Column:
        """Return the percent change from the previous row, or null on the first row and after a zero."""
        return (try_divide(value, self.previous(value)) - 1) * 100

    def rolling_deviation(self, value: ColumnOrName, window_size: int) -> Column:
        """Return the rolling sample standard deviation, or null with fewer than `window_size` non-null values."""
        window = self.trailing(window_size)
        return when(
            count(value).over(window) == window_size, stddev_samp(value).over(window)
        )

    def average_rank(self, value: ColumnOrName) -> Column:
        """Return the 1-based rank of `value` within its series. Ties get their average rank."""
        rank_window = Window.partitionBy(*self.by).orderBy(value)
        return (rank().over(rank_window) + count("*").over(rank_window)) / 2

    def is_among_highest(self, value: ColumnOrName, n: int) -> Column:
        """Return whether the row is in the top `n` of its series by `value`, breaking ties by earliest row."""
        rank_window = Window.partitionBy(*self.by).orderBy(
            column(value).desc(), self.order
        )
        return row_number().over(rank_window) <= n


def peak_period(value: ColumnOrName, period_col: str = "period") -> Column:
    """Return an aggregate expression for the earliest period with the highest non-null value."""
    value = column(value)
    return min_by(period_col, when(value.isNotNull(), struct(-value, period_col)))
