"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
)

from gridmart.runtime import materialize, shuffle_partitions

MAX_BROADCAST_GROUPS = 50_000
# A key is hot if it exceeds this fraction of the rows, so there are always fewer than 100 hot keys.
HOT_KEY_THRESHOLD = 0.01
_SALT_BUCKETS_PER_PARTITION = 8


def join_groups(
    rows: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, matching `groupBy` semantics."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        groups_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def attach_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    broadcast_groups: int = MAX_BROADCAST_GROUPS,
    at_most: float = math.inf,
) -> DataFrame:
    """Join each row to its group's `summary` row without shuffling a hot key to a single task.

    `size` names the column with each group's row count. A summary of up to `broadcast_groups` rows is
    broadcast in full. Otherwise, only groups with more than 1 / `broadcast_groups` of all rows are
    broadcast, which stays within the same limit, and the rest use a shuffle join. The summary is
    computed once, so all rows get consistent values even if it is approximate. Pass a known upper
    bound on its row count as `at_most` to skip the count when that bound is within the limit.
    """
    if at_most <= broadcast_groups:
        return join_groups(rows, broadcast(summary), keys)
    summary = materialize(summary)
    group_count, row_count = summary.agg(count("*"), F.sum(size)).first()
    if group_count <= broadcast_groups:
        return join_groups(rows, broadcast(summary), keys)
    hot_groups_df = summary.where(col(size) > row_count / broadcast_groups)
    remaining_df = join_groups(
        rows, broadcast(hot_groups_df.select(*keys)), keys, "left_anti"
    )
    return join_groups(rows, broadcast(hot_groups_df), keys).unionByName(
        join_groups(remaining_df, summary, keys)
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[object, float]:
    """Return each hot value of `key` with its fraction of the rows that have a non-null key."""
    counts_df = df.where(isnotnull(key)).groupBy(key).count()
    share = col("count") / counts_df.agg(F.sum("count")).scalar()
    return dict(
        counts_df.select(key, share.alias("share"))
        .where(col("share") > HOT_KEY_THRESHOLD)
        .collect()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[object, float],
    spread_by: str,
) -> DataFrame:
    """Inner join on `key`, salting hot keys by `spread_by` with bucket counts proportional to their row share."""
    if not hot_keys:
        return rows.join(lookup_df, key)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    num_buckets = coalesce(
        *(
            when(col(key) == value, math.ceil(hot_keys[value] * max_buckets))
            for value in hot_keys
        ),
        lit(1),
    )
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def full_join_series(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Full outer join two tables that are unique on `by` and `order_by`, keeping each series in one partition.

    A regular join would shuffle both sides on the full key, and per-series operations would then shuffle again.
    A union and aggregate needs only one shuffle. `in_left` flags the rows present in `left_df`.
    """
    union_df = left_df.withColumn("in_left", lit(True)).unionByName(
        right_df, allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in union_df.columns
        if name not in (*by, order_by)
    )
    return union_df.repartition(*by).groupBy(*by, order_by).agg(*agg_exprs)
