"""Summarize datasets whose exact column names are not known in advance."""

import logging
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, try_divide, zeroifnull

from gridmart.functions.exact import exact_sum
from gridmart.functions.text import as_number
from gridmart.model import RETAIL_FIELDS
from gridmart.operators.columns import (
    first_containing,
    select_existing,
    standardize_headers,
)
from gridmart.operators.reshape import union_by_name
from gridmart.plans.quality.staged import DATASET_NAMES, dataset_name
from gridmart.runtime import create_local_relation
from gridmart.sources.tables import read_with_inferred_schema

log = logging.getLogger(__name__)

# Maps source API field names to warehouse column names.
RENAMES = MappingProxyType(
    {
        "stateid": "state_id",
        "location": "location_id",
        "sectorid": "sector_id",
        "fueltypeid": "fuel_type_id",
        "generation": "net_generation_mwh",
        **RETAIL_FIELDS,
    }
)
KEY_COLUMNS = (
    "period",
    "period_raw",
    "country",
    "state_id",
    "location_id",
    "sector_id",
    "fuel_type_id",
)
MEASURE_COLUMNS = (
    "retail_sales_mwh",
    "price_cents_kwh",
    "revenue_million_usd",
    "net_generation_mwh",
    "value",
)
_SUMMARY_SCHEMA = (
    "dataset string, kept_columns string, category_column string, measure_column string, category string,"
    " row_count bigint, measure_sum double, measure_mean double"
)


def summarize_by_column_role(
    spark: SparkSession,
    data_dir: str,
    renames: Mapping[str, str] = RENAMES,
    keys: Sequence[str] = KEY_COLUMNS,
    figures: Sequence[str] = MEASURE_COLUMNS,
    category_patterns: Sequence[str] = ("fuel", "type"),
    measure_patterns: Sequence[str] = ("gen",),
) -> DataFrame:
    """Aggregate each staged dataset's measure by category, inferring both columns from their names.

    Headers are trimmed and renamed, then the columns listed in `keys` and `figures` are selected. Each role uses
    the first column whose name contains one of its patterns. The category falls back to the last key column and
    the measure to the first non-key column. Datasets with no column for either role are skipped with a warning.
    """
    summaries = [create_local_relation(spark, [], _SUMMARY_SCHEMA)]
    for spec in DATASET_NAMES:
        renamed_df = standardize_headers(
            read_with_inferred_schema(spark, data_dir, spec), renames
        )
        selected_df = select_existing(
            renamed_df.withColumn("dataset", dataset_name(spec)),
            ["dataset", *keys, *figures],
        )
        columns = selected_df.columns[1:]
        last_key = next((name for name in reversed(columns) if name in keys), None)
        category = first_containing(columns, category_patterns) or last_key
        measure = first_containing(columns, measure_patterns) or next(
            (name for name in columns if name not in keys), None
        )
        if not category or not measure:
            log.warning(
                "%s has no %s column among %s",
                spec.name,
                "measure" if category else "category",
                renamed_df.columns,
            )
            continue
        column_metadata = {
            "kept_columns": ",".join(columns),
            "category_column": category,
            "measure_column": measure,
        }
        pairs_df = selected_df.select(
            "dataset",
            *(col(f"`{name}`").cast("string") for name in (category, measure)),
        )
        parsed_df = pairs_df.toDF("dataset", "category", "value").withColumn(
            "value", as_number("value")
        )
        totals_df = (
            parsed_df.where(isnotnull("category"))
            .groupBy("dataset", "category")
            .agg(
                count("*").alias("row_count"),
                zeroifnull(exact_sum("value")).alias("measure_sum"),
                try_divide(exact_sum("value"), count("value")).alias("measure_mean"),
            )
        )
        summaries.append(
            totals_df.withColumns(
                {name: lit(value) for name, value in column_metadata.items()}
            )
        )
    return union_by_name(summaries)
