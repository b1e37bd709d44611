"""Profiles of a dataset: missing cells, imbalance, coverage and previews."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_and,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    replace,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gridmart.functions.exact import exact_sum, percent, rounded_mean
from gridmart.functions.text import is_missing, is_number, matches, text_array
from gridmart.operators.joins import attach_summary
from gridmart.operators.ordering import number_rows
from gridmart.operators.reshape import rows_of, union_by_name
from gridmart.runtime import create_local_relation, materialize

_BUCKETS_PER_PREVIEWED_ROW = 64
# The types that a text column may turn out to have; each holds all before it.
_TYPES = ("empty", "integer", "decimal", "text")
_INTEGER_PATTERN = r" *[+-]?\d+ *"


def aggregate_per_column(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    figures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """One row per group and column, with `row_count` and each aggregate in `figures`, in one pass."""
    aggregates = [
        figure(name).alias(f"_{label}_{name}")
        for name in columns
        for label, figure in figures.items()
    ]
    rows = (
        {
            "column_name": lit(name),
            **{label: col(f"_{label}_{name}") for label in figures},
        }
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .select(*by, "row_count", rows_of(rows))
    )


def missing_count(text: str) -> Column:
    """Aggregate: how many cells of a text column are missing."""
    return count_if(is_missing(text))


def summarize_missing(counts: DataFrame) -> DataFrame:
    """The rows whose `missing_count` is above 0, with its `missing_pct` of `row_count`."""
    return counts.where(col("missing_count") > 0).withColumn(
        "missing_pct", percent("missing_count", "row_count")
    )


def count_missing_cells(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Per group and text column that has missing cells: `row_count`, `missing_count` and `missing_pct`."""
    return summarize_missing(
        aggregate_per_column(df, by, columns, {"missing_count": missing_count})
    )


def column_totals(df: DataFrame) -> DataFrame:
    """Per column of any type: `row_count`, `missing_count`, and for doubles their `value_sum`."""
    types = dict(df.dtypes)
    figures = {
        "missing_count": lambda name: (
            missing_count(name) if types[name] == "string" else count_if(isnull(name))
        ),
        "value_sum": lambda name: (
            F.sum(name) if types[name] == "double" else lit(None).cast("double")
        ),
    }
    return aggregate_per_column(df, [], df.columns, figures)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Control figures for every column of some tables, which are read once.

    They are `row_count`, `null_count`, the `distinct_count` of all but doubles, the `value_sum` of doubles
    and the `max_length` of text. The columns of an empty table count zero.
    """

    def described(name: str, kind: str) -> dict[str, Column]:
        return {
            "column_name": lit(name),
            "text": (lit(None) if kind == "double" else col(name)).cast("string"),
            "figure": (col(name) if kind == "double" else lit(None)).cast("double"),
        }

    cells = union_by_name(
        df.select(
            lit(table).alias("table_name"),
            rows_of(described(*typed) for typed in df.dtypes),
        )
        for table, df in tables.items()
    )
    counts = cells.groupBy("table_name", "column_name").agg(
        F.count("*").alias("rows"),
        count_if(isnull("text") & isnull("figure")).alias("nulls"),
        count_distinct("text").alias("texts"),
        F.sum("figure").alias("value_sum"),
        F.max(length("text")).alias("longest"),
    )
    names = [(table, *typed) for table, df in tables.items() for typed in df.dtypes]
    declared = create_local_relation(
        cells.sparkSession, names, "table_name string, column_name string, kind string"
    )
    return declared.join(counts, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        zeroifnull("rows").alias("row_count"),
        zeroifnull("nulls").alias("null_count"),
        when(col("kind") != "double", zeroifnull("texts")).alias("distinct_count"),
        "value_sum",
        when(col("kind") == "string", col("longest")).alias("max_length"),
    )


def inferred_types(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Per group and text column: `row_count`, and the narrowest `inferred_type` that holds every cell."""

    def widest_cell(name: str) -> Column:
        number = when(
            matches(name, _INTEGER_PATTERN), _TYPES.index("integer")
        ).otherwise(_TYPES.index("decimal"))
        cell = when(is_missing(name), _TYPES.index("empty")).when(
            is_number(name), number
        )
        return F.max(cell.otherwise(_TYPES.index("text")))

    widest = aggregate_per_column(df, by, columns, {"inferred_type": widest_cell})
    return widest.withColumn(
        "inferred_type", get(text_array(_TYPES), col("inferred_type"))
    )


def cell_counts(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and text column: `row_count`, `missing_count`, and `is_numeric` if all other cells are numbers."""

    def is_numeric(name: str) -> Column:
        return bool_and(is_missing(name) | is_number(name))

    figures = {"missing_count": missing_count, "is_numeric": is_numeric}
    return aggregate_per_column(df, by, columns, figures)


def summarize_sparsity(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """From `cell_counts`, per group: its size, its share of missing cells, and how many columns are numeric."""
    return counts.groupBy(*by).agg(
        F.max("row_count").alias("row_count"),
        F.count("*").cast("int").alias("column_count"),
        F.sum("row_count").alias("total_cells"),
        F.sum("missing_count").alias("missing_cells"),
        percent(F.sum("missing_count"), F.sum("row_count")).alias("sparsity_pct"),
        count_if("is_numeric").cast("int").alias("numeric_columns"),
    )


def _ratio_to_min(value: Column, smallest: Column) -> Column:
    """How many times `smallest` fits into `value`; infinite where `smallest` is not positive."""
    return when(smallest <= 0, float("inf")).otherwise(try_divide(value, smallest))


def compute_total_imbalance(
    df: DataFrame, category: str, value: str, copies: str | None = None
) -> DataFrame:
    """Per category: its `total`, its `share_pct` of all totals and its `ratio_to_min`, the smallest one."""
    totals = materialize(
        df.groupBy(category).agg(zeroifnull(exact_sum(value, copies)).alias("total"))
    )
    overall = totals.agg(
        struct(exact_sum("total").alias("sum"), F.min("total").alias("min"))
    ).scalar()
    return totals.withColumn("_overall", overall).select(
        category,
        "total",
        percent("total", "_overall.sum").alias("share_pct"),
        _ratio_to_min(col("total"), col("_overall.min")).alias("ratio_to_min"),
    )


def compute_mean_imbalance(
    df: DataFrame, by: Sequence[str], member: str, value: str, copies: str | None = None
) -> DataFrame:
    """Per group and member: its `mean_value`, and the group's largest mean over its smallest."""
    count = F.sum(when(isnotnull(value), col(copies))) if copies else F.count(value)
    mean = try_divide(exact_sum(value, copies), count)
    means = materialize(df.groupBy(*by, member).agg(mean.alias("mean_value")))
    ratios = means.groupBy(*by).agg(
        F.count("*").alias("_members"),
        _ratio_to_min(F.max("mean_value"), F.min("mean_value")).alias("max_min_ratio"),
    )
    return attach_summary(means, ratios, by, size="_members").drop("_members")


def summarize_coverage(
    df: DataFrame, by: Sequence[str], measure: str, places: int = 4
) -> DataFrame:
    """Per group: its rows, those that have the measure, its first and last `period`, and the mean."""
    # Periods become numbers for the aggregate, which keeps it a hash aggregate instead of a sort.
    month = replace("period", lit("-")).try_cast("int")

    def as_period(number: Column) -> Column:
        return overlay(lpad(number.cast("string"), 6, "0"), lit("-"), 5, 0)

    return df.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        F.count(measure).alias("non_null_rows"),
        as_period(F.min(month)).alias("first_period"),
        as_period(F.max(month)).alias("last_period"),
        rounded_mean(measure, places).alias("mean_value"),
    )


def rank_members_by_count(df: DataFrame, by: Sequence[str], member: str) -> DataFrame:
    """Per group and non-null member: `row_count`, its `position`, largest first, and `member_total`."""
    counts = (
        df.where(isnotnull(member))
        .groupBy(*by, member)
        .agg(F.count("*").alias("row_count"))
    )
    numbered = number_rows(counts, [*by, desc("row_count"), member], "_number")
    groups = numbered.groupBy(*by).agg(
        F.min("_number").alias("_first"), F.count("*").alias("member_total")
    )
    position = (col("_number") - col("_first") + 1).alias("position")
    ranked = attach_summary(numbered, groups, by, size="member_total")
    return ranked.select(*by, member, "row_count", position, "member_total")


def get_first_records(
    df: DataFrame, by: Sequence[str], id_column: str, count: int
) -> DataFrame:
    """Each group's `count` lowest ids, with their `position` and the group's `row_count`.

    Rows that share an id are copies. Nothing is sorted: a pass over the ids alone finds the lowest
    in each of some hash buckets, and no wanted id can lie above the `count`-th lowest of those.
    """
    bucket = pmod(xxhash64(id_column), lit(count * _BUCKETS_PER_PREVIEWED_ROW))
    bounds = (
        df.groupBy(*by, bucket)
        .agg(F.min(id_column).alias("_lowest"), F.count("*").alias("_rows"))
        .groupBy(*by)
        .agg(
            get(array_sort(collect_list("_lowest")), count - 1).alias("_bound"),
            F.sum("_rows").alias("row_count"),
        )
    )
    return (
        attach_summary(df, bounds, by, size="row_count")
        .where(isnull("_bound") | (col(id_column) <= col("_bound")))
        .drop("_bound")
        .distinct()
        .withColumn(
            "position", row_number().over(Window.partitionBy(*by).orderBy(id_column))
        )
        .where(col("position") <= count)
    )
