"""Distributed row numbering and running totals for data too large to sort in one task.

A window over an entire table, or over a heavily skewed group, runs in a single task. These
operators range-partition the data into similarly sized partitions, compute within each partition,
and add an offset from the preceding ones. The partitions are checkpointed first, because resampling
after an executor failure could change the range boundaries. Ties are broken by source partition id,
so even a large number of tied rows can be split across ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from gridmart.functions.text import ColumnOrName
from gridmart.operators.joins import join_groups
from gridmart.runtime import create_local_relation, materialize

RangeFilter = Callable[[Column, Column, Column], Column]


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers from `start`, ordered by `order_by`."""
    sorted_df = df.orderBy(*order_by, spark_partition_id())
    position_cols = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    # Safe to collect: one row per partition, regardless of partition size.
    partition_stats = (
        indexed_df.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
    )
    offsets = []
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, start - min_id))
        start += row_count
    joined_df = indexed_df.join(
        broadcast(
            create_local_relation(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return joined_df.select(
        (col("_slot") + col("_shift")).alias(output_col), *df.columns
    )


class RangePartitionedTable:
    """A materialized table, range-partitioned on `by` and `order_by` into similarly sized partitions."""

    def __init__(self, df: DataFrame, by: Sequence[str], order_by: str):
        self.by, self.order = list(by), order_by
        partitioned_df = df.repartitionByRange(*by, order_by, spark_partition_id())
        self._ranged = materialize(
            partitioned_df.withColumn("_range", spark_partition_id())
        )
        self.count = self._ranged.rdd.getNumPartitions()
        self.rows = self._ranged.drop("_range")

    def running_totals(
        self, amounts: Sequence[str], range_filter: RangeFilter | None = None
    ) -> DataFrame:
        """Add `<amount>_before` (the sum of the group's preceding rows) and `<amount>_total` (the group total).

        Ties are ordered arbitrarily, and amounts must be non-null. For groups spanning multiple ranges,
        `range_filter` selects the ranges to keep, given the first amount's sum before the range, through
        the end of the range and over the whole group. Rows in the other ranges are pruned before sorting.
        """
        frames = _window_frames(
            Window.partitionBy("_range", *self.by).orderBy(self.order)
        )
        prefix_sums = {
            amount: F.sum(amount).over(frames["through"]) - col(amount)
            for amount in amounts
        }
        totals = {amount: F.sum(amount).over(frames["whole"]) for amount in amounts}
        df = self._ranged
        if self.count > 1:
            df = join_groups(
                df, broadcast(self._carried(amounts)), [*self.by, "_range"], "left"
            )
            prefix_sums = {
                amount: zeroifnull(f"_earlier_{amount}") + prefix_sums[amount]
                for amount in amounts
            }
            totals = {
                amount: coalesce(f"_whole_{amount}", totals[amount])
                for amount in amounts
            }
            if range_filter:
                sum_before, sum_through, group_total = (
                    col(f"_{name}_{amounts[0]}") for name in frames
                )
                df = df.where(
                    group_total.isNull()
                    | range_filter(zeroifnull(sum_before), sum_through, group_total)
                )
            # Hash partitioning could send several large ranges to one task, so partition directly by range id.
            df = df.repartitionById(self.count, "_range")
        return df.select(
            *self.rows.columns,
            *(prefix_sums[amount].alias(f"{amount}_before") for amount in amounts),
            *(totals[amount].alias(f"{amount}_total") for amount in amounts),
        )

    def _carried(self, amounts: Sequence[str]) -> DataFrame:
        """Return cumulative and total sums for groups that span a range boundary (at most two rows per range)."""
        frames = _window_frames(Window.partitionBy(*self.by).orderBy("_range"))
        sums = {
            f"_{name}_{amount}": F.sum(amount).over(frame)
            for name, frame in frames.items()
            for amount in amounts
        }
        return (
            self._ranged.groupBy(*self.by, "_range")
            .agg(*(F.sum(amount).alias(amount) for amount in amounts))
            .withColumns({"_pieces": count("*").over(frames["whole"]), **sums})
            .where(col("_pieces") > 1)
            .select(*self.by, "_range", *sums)
        )


def _window_frames(window: WindowSpec) -> dict[str, WindowSpec]:
    frame_ends = {
        "earlier": -1,
        "through": Window.currentRow,
        "whole": Window.unboundedFollowing,
    }
    return {
        name: window.rowsBetween(Window.unboundedPreceding, end)
        for name, end in frame_ends.items()
    }
