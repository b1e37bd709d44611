"""Data quality profiles of the raw staged records, before any cleaning or deduplication."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    xxhash64,
    zeroifnull,
)

from gridmart.functions.periods import parse_month, parse_month_label
from gridmart.functions.text import as_number, text_array
from gridmart.model import INDICATORS
from gridmart.operators.columns import parse_and_filter
from gridmart.operators.constraints import TableSpec
from gridmart.operators.profiling import (
    cell_counts,
    get_first_records,
    inferred_types,
    compute_mean_imbalance,
    count_missing_cells,
    summarize_sparsity,
    compute_total_imbalance,
)
from gridmart.operators.quartiles import FENCE_FACTOR, approximate_outliers, outliers
from gridmart.operators.reshape import melt, union_by_name
from gridmart.schema import (
    ECONOMIES,
    GENERATION_RECORDS,
    INDICATOR_RECORDS,
    RETAIL_RECORDS,
    source_columns,
)
from gridmart.sources.tables import read_table

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14
# Dataset name for each staged table. In the indicator table, each indicator is a separate dataset.
DATASET_NAMES = {
    GENERATION_RECORDS: "generation",
    RETAIL_RECORDS: "retail",
    INDICATOR_RECORDS: None,
}


def dataset_name(spec: TableSpec) -> Column:
    """Return a column with the dataset name for each row of a staged table."""
    return lit(DATASET_NAMES[spec]) if DATASET_NAMES[spec] else col("indicator")


@dataclass(frozen=True, eq=False)
class StagedDataset:
    """A staged table with a `dataset` column. `headline` names its period, area and primary measure columns."""

    rows: DataFrame
    columns: list[str]
    measures: list[str]
    headline: tuple[str, str, str]
    month: Column


def read_staged_datasets(spark: SparkSession, data_dir: str) -> list[StagedDataset]:
    """Read the staged generation, retail and indicator tables."""
    dfs = {
        spec: read_table(spark, data_dir, spec).withColumn(
            "dataset", dataset_name(spec)
        )
        for spec in DATASET_NAMES
    }
    return [
        StagedDataset(
            rows=dfs[GENERATION_RECORDS],
            columns=source_columns(GENERATION_RECORDS),
            measures=["generation"],
            headline=("period", "location", "generation"),
            month=parse_month("period"),
        ),
        StagedDataset(
            rows=dfs[RETAIL_RECORDS],
            columns=source_columns(RETAIL_RECORDS),
            measures=["sales", "price", "revenue"],
            headline=("period", "stateid", "price"),
            month=parse_month("period"),
        ),
        StagedDataset(
            rows=dfs[INDICATOR_RECORDS],
            columns=["period_raw", "country", "value"],
            measures=["value"],
            headline=("period_raw", "country", "value"),
            month=parse_month_label("period_raw"),
        ),
    ]


def _read_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = read_table(spark, data_dir, INDICATOR_RECORDS).where(
        isnotnull("country")
    )
    return records_df.select("indicator", "country", as_number("value").alias("value"))


def _read_generation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = read_table(spark, data_dir, GENERATION_RECORDS).where(
        isnotnull("fueltypeid")
    )
    return records_df.select(
        col("fueltypeid").alias("fuel_type_id"), as_number("generation").alias("value")
    )


def staging_preview(spark: SparkSession, data_dir: str, records: int = 3) -> DataFrame:
    """Return the row count and first ingested records of each staged dataset."""
    preview_columns = ("record_id", "period", "area", "value")
    combined_df = union_by_name(
        table.rows.select("dataset", "record_id", *table.headline).toDF(
            "dataset", *preview_columns
        )
        for table in read_staged_datasets(spark, data_dir)
    )
    preview_df = get_first_records(combined_df, ["dataset"], "record_id", records)
    return preview_df.select("dataset", "position", "row_count", *preview_columns)


def staged_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged dataset's size, share of missing values and number of fully numeric columns."""
    counts = (
        cell_counts(table.rows, ["dataset"], table.columns)
        for table in read_staged_datasets(spark, data_dir)
    )
    return summarize_sparsity(union_by_name(counts), ["dataset"])


def staged_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each staged column's type from all its values. A measure inferred as text contains non-numeric markers."""
    tables = read_staged_datasets(spark, data_dir)
    return union_by_name(
        inferred_types(table.rows, ["dataset"], table.columns) for table in tables
    )


def staged_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, minimum, maximum and period range of each staged measure's numeric values."""
    monthly_ranges = []
    for table in read_staged_datasets(spark, data_dir):
        dated_df = table.rows.withColumn("month", table.month)
        values_df = parse_and_filter(
            melt(dated_df, ["dataset", "month"], table.measures),
            "value",
            as_number("value"),
        )
        monthly_ranges.append(
            values_df.groupBy("dataset", "measure", "month").agg(
                *_range_aggregates("value", "value", F.count("*"))
            )
        )
    return (
        union_by_name(monthly_ranges)
        .groupBy("dataset", "measure")
        .agg(
            *_range_aggregates("min_value", "max_value", F.sum("n")),
            F.min("month").alias("first_period"),
            F.max("month").alias("last_period"),
        )
    )


def _range_aggregates(min_column: str, max_column: str, count: Column) -> list[Column]:
    return [
        count.alias("n"),
        F.min(min_column).alias("min_value"),
        F.max(max_column).alias("max_value"),
    ]


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per staged column, omitting columns with none."""
    tables = read_staged_datasets(spark, data_dir)
    return union_by_name(
        count_missing_cells(table.rows, ["dataset"], table.columns) for table in tables
    ).drop("row_count")


def missing_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per indicator and country. Months with no record are not counted as missing."""
    records_df = read_table(spark, data_dir, INDICATOR_RECORDS).where(
        isnotnull("country")
    )
    return count_missing_cells(records_df, ["indicator", "country"], ["value"]).drop(
        "column_name"
    )


def fuel_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's total staged generation, its share and its ratio to the smallest total."""
    totals_df = compute_total_imbalance(
        _read_generation_values(spark, data_dir), "fuel_type_id", "value"
    )
    return totals_df.withColumnRenamed("total", "total_generation")


def indicator_mean_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean per indicator and country, with each indicator's ratio of largest to smallest mean."""
    return compute_mean_imbalance(
        _read_indicator_values(spark, data_dir), ["indicator"], "country", "value"
    )


def iqr_outliers(
    spark: SparkSession, data_dir: str, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Count outliers in each staged measure using exact IQR fences."""
    values_df = union_by_name(
        melt(table.rows, ["dataset"], table.measures)
        for table in read_staged_datasets(spark, data_dir)
    )
    return outliers(
        values_df.withColumn("value", as_number("value")),
        ["dataset", "measure"],
        "value",
        factor,
    )


def iqr_outliers_by_country(
    spark: SparkSession, data_dir: str, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Count outliers using exact IQR fences computed per indicator and country."""
    return outliers(
        _read_indicator_values(spark, data_dir),
        ["indicator", "country"],
        "value",
        factor,
    )


def approx_generation_fences(
    spark: SparkSession, data_dir: str, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Count outliers per fuel using approximate IQR fences, which avoids shuffling the raw values."""
    return approximate_outliers(
        _read_generation_values(spark, data_dir), ["fuel_type_id"], "value", factor
    )


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct generation areas and series, per month and overall, to detect incomplete extracts.

    The `total` row merges the monthly HyperLogLog sketches, so the records are read and hashed only once.
    """
    series_key = ["location", "sectorid", "fueltypeid"]
    key_hashes = {
        "area_count": xxhash64("location"),
        "series_count": xxhash64(*series_key),
    }
    records_df = read_table(spark, data_dir, GENERATION_RECORDS).withColumn(
        "period", parse_month("period")
    )
    return (
        records_df.dropna(subset=["period", *series_key])
        .groupBy("period")
        .agg(
            F.count("*").alias("row_count"),
            *(
                hll_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
        .rollup("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
        .where(col("row_count") > 0)
        .fillna({"period": "total"})
    )


def indicator_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and period coverage per indicator and listed economy, flagging pairs with no records."""
    records_df = read_table(spark, data_dir, INDICATOR_RECORDS)
    observed_df = (
        records_df.groupBy(
            "indicator",
            col("country").alias("country_name"),
            parse_month_label("period_raw").alias("period"),
        )
        .count()
        .groupBy("indicator", "country_name")
        .agg(
            F.sum("count").alias("rows"),
            F.count("period").alias("months"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
    expected_df = read_table(spark, data_dir, ECONOMIES).withColumn(
        "indicator", explode(text_array(INDICATORS))
    )
    return expected_df.join(observed_df, ["indicator", "country_name"], "left").select(
        "indicator",
        "country_code",
        zeroifnull("rows").alias("row_count"),
        zeroifnull("months").alias("month_count"),
        "first_period",
        "last_period",
        isnull("rows").alias("is_absent"),
    )
