"""Deduplication by key.

These operators use aggregates rather than ranking windows. Partial aggregation runs before the shuffle,
so even a heavily duplicated key shuffles only one row per task. With string payloads or multiple ordering
columns, Spark falls back to sort aggregation, which is fastest with the highest-cardinality key first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

from gridmart.functions.text import ColumnOrName, column

_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}


def sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    """Combine `order_by` into one sort key. A single column stays unwrapped, allowing hash aggregation if numeric."""
    return column(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable,
) -> DataFrame:
    rank_key = sort_key(order_by)
    payload = {name: data_type for name, data_type in df.dtypes if name not in keys}
    if len(order_by) == 1 and set(payload.values()) <= _FIXED_WIDTH_TYPES:
        # Fixed-width columns support hash aggregation individually, but not when wrapped in a struct.
        deduped_df = df.groupBy(*keys).agg(
            *(agg_fn(name, rank_key).alias(name) for name in payload)
        )
    else:
        deduped_df = (
            df.groupBy(*keys)
            .agg(agg_fn(struct(*payload), rank_key).alias("_row"))
            .select(*keys, "_row.*")
        )
    return deduped_df.select(*df.columns)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, preserving nulls. Assumes `order_by` is non-null and tied rows are identical."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, preserving nulls. Assumes `order_by` is non-null and tied rows are identical."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def deduplicate_ignoring_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows that differ only in `id_column`, keeping the lowest id. Nulls compare as equal."""
    non_id_cols = [name for name in df.columns if name != id_column]
    return (
        df.groupBy(*non_id_cols)
        .agg(F.min(id_column).alias(id_column))
        .select(*df.columns)
    )
