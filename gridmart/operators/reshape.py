"""Reshape between wide and long formats, and from yearly to monthly grain."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    map_from_entries,
    raise_error,
    struct,
    try_element_at,
    when,
)

from gridmart.functions.periods import Calendar
from gridmart.functions.text import text_array


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def rows_of(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return an expression that explodes each input row into `rows`, which must share a schema."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def melt(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot `value_cols` into rows of `id_cols`, `measure` and `value`, keeping nulls."""
    return df.unpivot(list(id_cols), list(value_cols), "measure", "value")


def only_value(value: Column) -> Column:
    """Aggregate a pivot cell to its single non-null value. Fails the job if there is more than one."""
    return when(
        count(value) > 1, raise_error("a pivoted cell has more than one value")
    ).otherwise(F.max(value))


def pivot_wide(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    aliases: Mapping[object, str],
    value: str,
    agg_fn: Callable[[Column], Column] = only_value,
) -> DataFrame:
    """Pivot to wide format in one shuffle. `aliases` maps values of `pivot_col` to output column names.

    Cells with no matching rows are null. Groups with none of the listed values are still returned.
    """
    pivot_expr = col(pivot_col)
    value_expr = col(value)
    aggregates = (
        agg_fn(when(pivot_expr == key, value_expr)).alias(name)
        for key, name in aliases.items()
    )
    return df.groupBy(*by).agg(*aggregates)


def explode_years_to_months(df: DataFrame, year_col: str) -> DataFrame:
    """Explode each row's four-digit year into twelve rows with a monthly `period`, dropping null years."""
    months = explode(text_array(f"-{month:02d}" for month in range(1, 13))).alias(
        "_month"
    )
    expanded = df.where(col(year_col).isNotNull()).select("*", months)
    return expanded.withColumn("period", concat(year_col, "_month")).drop("_month")


def fill_missing_months(
    df: DataFrame, by: Sequence[str], value: str, calendar: Calendar
) -> DataFrame:
    """Reindex each series to the calendar's months, with a null `value` for missing months.

    `df` must have one row per series and `period`, so each series' map is bounded by the number
    of months. This takes a single shuffle, and the result stays partitioned by series.
    """
    values_by_period = map_from_entries(collect_list(struct("period", value))).alias(
        "_known"
    )
    return (
        df.where(calendar.contains("period"))
        .groupBy(*by)
        .agg(values_by_period)
        .select(*by, "_known", explode(text_array(calendar.periods)).alias("period"))
        .select(*by, "period", try_element_at("_known", col("period")).alias(value))
    )
