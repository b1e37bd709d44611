"""Upserts for dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gridmart.operators.ordering import number_rows


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite matched rows (even with nulls), insert new keys and keep unmatched target rows.

    Both inputs must be unique on `keys`. Target columns missing from `source_df` keep their values.
    Adds a `change` column set to `inserted`, `updated` or `kept`.
    """
    attributes = [name for name in source_df.columns if name not in keys]
    old_df = target_df.withColumn("_is_stored", lit(True))
    new_df = source_df.select(*keys, struct(*attributes).alias("_new"))
    in_source = isnotnull("_new")
    change = (
        when(~in_source, "kept")
        .when(col("_is_stored"), "updated")
        .otherwise("inserted")
    )
    updates = {
        name: when(in_source, col("_new")[name]).otherwise(col(name))
        for name in attributes
    }
    return (
        old_df.join(new_df, list(keys), "full")
        .withColumns(updates)
        .select(*target_df.columns, change.alias("change"))
    )


def upsert_with_ids(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Upsert on a natural key, preserving existing surrogate ids and assigning sequential new ones in key order.

    Any ids in `source_df` are ignored.
    """
    merged_df = upsert(target_df, source_df.drop(id_column), keys)
    is_new = col("change") == "inserted"
    max_id = target_df.agg(greatest(F.max(id_column), lit(0))).first()[0]
    inserted_df = number_rows(
        merged_df.where(is_new).drop(id_column), keys, id_column, start=max_id + 1
    )
    return merged_df.where(~is_new).unionByName(inserted_df)


def differences(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two versions of a table, returning the `keys` and `change` type of each changed row.

    `change` is `added`, `removed` or `revised`. For revised rows, `changed_columns` lists the differing
    columns in alphabetical order. Value comparisons are null-safe.
    """
    value_cols = sorted(set(new_df.columns) - set(keys))
    before_df, after_df = (
        df.select(*keys, struct(*value_cols).alias(side))
        for df, side in ((old_df, "_old"), (new_df, "_new"))
    )
    names = (
        when(~col("_old")[name].eqNullSafe(col("_new")[name]), name)
        for name in value_cols
    )
    changed_cols = concat_ws(",", *names)
    change = (
        when(isnull("_old"), "added")
        .when(isnull("_new"), "removed")
        .when(changed_cols != "", "revised")
    )
    diff_df = (
        before_df.join(after_df, list(keys), "full")
        .withColumn("change", change)
        .where(isnotnull("change"))
    )
    return diff_df.select(
        *keys,
        "change",
        when(col("change") == "revised", changed_cols).alias("changed_columns")
    )
