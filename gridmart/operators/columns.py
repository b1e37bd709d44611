"""Helpers for renaming, selecting and parsing raw input columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, lit
from pyspark.sql.types import NumericType


def parse_and_filter(df: DataFrame, output_col: str, parse_expr: Column) -> DataFrame:
    """Add `parse_expr` as `output_col` and drop the rows where it is null.

    The optimizer would inline a projected expression into every downstream filter on it, parsing each row
    repeatedly. It cannot push these filters through a generator, so `explode` ensures each row is parsed once.
    """
    return df.withColumn(output_col, explode(array(parse_expr))).where(
        isnotnull(output_col)
    )


def standardize_headers(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Trim the column names, then apply `renames`. Entries for missing columns are ignored."""
    return df.toDF(
        *(renames.get(header.strip(), header.strip()) for header in df.columns)
    )


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the `columns` that exist in `df`, in the requested order."""
    return df.select(
        *(f"`{name}`" for name in dict.fromkeys(columns) if name in df.columns)
    )


def standardize_columns(
    df: DataFrame, renames: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Standardize headers and select exactly `columns` for a fixed schema. Missing columns become null strings."""
    selected_df = select_existing(standardize_headers(df, renames), columns)
    missing_cols = {
        name: lit(None).cast("string")
        for name in columns
        if name not in selected_df.columns
    }
    return selected_df.withColumns(missing_cols).select(*columns)


def first_containing(names: Sequence[str], substrings: Sequence[str]) -> str | None:
    """Return the first name that contains any of `substrings` (case-insensitive), or None."""
    return next(
        (
            name
            for name in names
            if any(substring.lower() in name.lower() for substring in substrings)
        ),
        None,
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
