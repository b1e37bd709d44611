"""Unpivot wide tables with one row per period, one column per country and a separate header per file.

CSV files and workbooks are both passed in as rows of `file_id` and `cells`, a string array whose
first element is the row label. Only header cells are joined to the economies table; data rows are
shuffled as arrays and exploded last. Each row also has `pieces`, a salt bucket count derived from
the file size, so that a very large file is unpivoted by many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
)


def row_label() -> Column:
    """Return the row label, the first element of `cells`."""
    return get("cells", 0)


def find_economy_columns(headers: DataFrame, economies: DataFrame) -> DataFrame:
    """Match header cells to economies, returning a `columns` array of position, code and name per file.

    Files with no match are dropped, and duplicate names resolve to the leftmost column. The array is
    never longer than the file's header.
    """
    header_cells = headers.select(
        "file_id", "pieces", posexplode_outer("cells").alias("position", "country_name")
    )
    return (
        header_cells.where(col("position") > 0)
        .join(economies.select("country_code", "country_name"), "country_name")
        .repartition("file_id")
        .groupBy("file_id", "pieces", "country_code", "country_name")
        .agg(F.min("position").alias("position"))
        .groupBy("file_id", "pieces")
        .agg(
            sort_array(
                collect_list(struct("position", "country_code", "country_name"))
            ).alias("columns")
        )
    )


def with_header(
    rows: DataFrame, row_number_column: str, headers: DataFrame
) -> DataFrame:
    """Join each row to its file's single row in `headers`, salting the join key into `pieces` buckets."""
    join_keys = ["file_id", "piece"]
    salted_rows = (
        rows.withColumn("piece", col(row_number_column) % col("pieces"))
        .drop("pieces")
        .repartition(*join_keys)
    )
    replicated_headers = headers.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    ).drop("pieces")
    # Force a sort-merge join: size estimates come from compressed files, so Spark might broadcast the rows.
    return salted_rows.join(replicated_headers.hint("merge"), join_keys).drop("piece")


def melt_rows(
    rows: DataFrame, row_number_column: str, economy_columns: DataFrame
) -> DataFrame:
    """Unpivot to one row per data row and economy column, with its `position`, economy and `cell`.

    `cell` is null if the data row has too few cells.
    """
    melted = with_header(rows, row_number_column, economy_columns).select(
        "*", inline("columns")
    )
    return melted.withColumn("cell", get("cells", col("position"))).drop(
        "cells", "columns"
    )
