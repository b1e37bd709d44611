"""Clean staged retail and generation records.

Records are deduplicated before the join to the economies table, so repeatedly extracted areas are
reduced map-side. The economies table grows with the data, so it is never given a broadcast hint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col

from gridmart.functions.periods import parse_month, calendar_parts, first_day
from gridmart.functions.text import as_number
from gridmart.model import OTHER_FUEL, RETAIL_FIELDS, RETAIL_MEASURES, UTILITY_PRODUCERS
from gridmart.operators.columns import parse_and_filter
from gridmart.operators.constraints import TableSpec
from gridmart.operators.dedup import deduplicate_ignoring_id
from gridmart.schema import (
    ECONOMIES,
    FACT_GENERATION,
    FACT_RETAIL,
    FUEL_ATTRIBUTES,
    FUEL_CODES,
    GENERATION_RECORDS,
    RETAIL_RECORDS,
)
from gridmart.sources.tables import read_table


def retail_measure_columns() -> list[Column]:
    """Return the staged price, sales and revenue columns, cast to numbers and aliased to their warehouse names."""
    return [as_number(field).alias(measure) for field, measure in RETAIL_FIELDS.items()]


def is_utility_record() -> Column:
    """Return a predicate matching electric utility generation records, however the sector ID is formatted."""
    sector = col("sectorid")
    canonical_id = str(UTILITY_PRODUCERS)
    return (sector == canonical_id) | (
        sector.contains(canonical_id) & (as_number(sector) == UTILITY_PRODUCERS)
    )


def build_raw_batches(
    retail: DataFrame, generation: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Return the raw staged records for each fact table, with key columns named `period`, `area` and `member`."""
    utility_records = generation.where(is_utility_record())
    return {
        FACT_RETAIL: retail.withColumnsRenamed(
            {"stateid": "area", "sectorid": "member"}
        ),
        FACT_GENERATION: utility_records.withColumnsRenamed(
            {"location": "area", "fueltypeid": "member"}
        ),
    }


def filter_valid_months(records: DataFrame) -> DataFrame:
    """Keep records whose `period` is a valid month and normalize it to `YYYY-MM`."""
    return parse_and_filter(records, "period", parse_month("period"))


def filter_listed_economies(
    df: DataFrame, economies: DataFrame, join_key: str = "country_code"
) -> DataFrame:
    """Keep rows whose `join_key` column matches a country code in `economies`."""
    return df.join(
        economies.select(col("country_code").alias(join_key)), join_key, "left_semi"
    ).select(*df.columns)


def filter_core_fuels(fuel_codes: DataFrame) -> DataFrame:
    """Keep the core fuels used by the scheduled load."""
    return fuel_codes.where("is_core").drop("is_core")


def classify_fuels(df: DataFrame, fuel_lookup: DataFrame) -> DataFrame:
    """Add name, category and renewable flag by `fuel_type_id`. Unmatched fuels default to Other, non-renewable."""
    defaults = {
        "fuel_name": OTHER_FUEL,
        "fuel_category": OTHER_FUEL,
        "is_renewable": False,
    }
    # Broadcast the fixed-size fuel lookup: shuffling on such a low-cardinality key would skew the partitions.
    return df.join(
        broadcast(fuel_lookup.select("fuel_type_id", *FUEL_ATTRIBUTES)),
        "fuel_type_id",
        "left",
    ).fillna(defaults)


def clean_retail_revisions(
    records: DataFrame, sectors: Sequence[str] | None = None
) -> DataFrame:
    """Clean retail records for analysis, keeping each distinct revision with a price or sales, even with an invalid period."""
    if sectors is not None:
        records = records.where(col("sectorid").isin(*sectors))
    typed = records.select(
        "record_id",
        "period",
        col("stateid").alias("state_id"),
        col("sectorid").alias("sector_id"),
        "sector_name",
        *retail_measure_columns(),
    )
    valid = typed.where(coalesce("price_cents_kwh", "retail_sales_mwh").isNotNull())
    return (
        deduplicate_ignoring_id(valid, "record_id")
        .withColumn("period", parse_month("period"))
        .drop("sector_name")
    )


def clean_retail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast retail records, drop exact duplicates and keep only listed economies and valid months."""
    typed = filter_valid_months(read_table(spark, data_dir, RETAIL_RECORDS)).select(
        "record_id",
        "period",
        col("stateid").alias("state_id"),
        col("sectorid").alias("sector_id"),
        "sector_name",
        *retail_measure_columns(),
        "state_description",
        "sales_units",
        "price_units",
        "revenue_units",
    )
    deduplicated = deduplicate_ignoring_id(typed, "record_id")
    return filter_listed_economies(
        deduplicated, read_table(spark, data_dir, ECONOMIES), "state_id"
    ).select(
        "record_id",
        "period",
        first_day().alias("period_date"),
        *calendar_parts(),
        "state_id",
        "sector_id",
        "sector_name",
        *RETAIL_MEASURES,
    )


def retail_revenue_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `revenue_estimate` (sales * price / 100) to listed economies' retail records to cross-check reported revenue."""
    revisions = clean_retail_revisions(read_table(spark, data_dir, RETAIL_RECORDS))
    matched = filter_listed_economies(
        revisions, read_table(spark, data_dir, ECONOMIES), "state_id"
    )
    return matched.withColumn(
        "revenue_estimate", col("retail_sales_mwh") * col("price_cents_kwh") / 100
    )


def _deduplicate_and_classify(
    typed: DataFrame, fuels: DataFrame, *key_columns: str
) -> DataFrame:
    """Deduplicate typed generation records, then add date parts and fuel attributes."""
    column_mapping = {
        "location": "location_id",
        "fueltypeid": "fuel_type_id",
        "sectorid": "sector_id",
    }
    deduplicated = deduplicate_ignoring_id(
        typed.drop("extracted_at").withColumnsRenamed(column_mapping), "record_id"
    )
    net_generation = col("generation").alias("net_generation_mwh")
    return classify_fuels(deduplicated, fuels).select(
        "record_id",
        "period",
        *calendar_parts(),
        *key_columns,
        *FUEL_ATTRIBUTES,
        net_generation,
    )


def clean_generation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast utility generation records with valid months, drop exact duplicates and classify core fuels."""
    records = filter_valid_months(
        read_table(spark, data_dir, GENERATION_RECORDS).where(is_utility_record())
    )
    typed = records.withColumn("generation", as_number("generation")).drop("sectorid")
    fuels = filter_core_fuels(read_table(spark, data_dir, FUEL_CODES))
    return _deduplicate_and_classify(typed, fuels, "location_id", "fuel_type_id")


def clean_generation_all_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean non-negative generation records from all producer sectors for analysis, using the full fuel lookup."""
    records = parse_and_filter(
        read_table(spark, data_dir, GENERATION_RECORDS),
        "generation",
        as_number("generation"),
    )
    typed = (
        records.where(col("generation") >= 0)
        .withColumn("period", parse_month("period"))
        .drop("state_description", "sector_description", "generation_units")
    )
    fuels = read_table(spark, data_dir, FUEL_CODES)
    return _deduplicate_and_classify(
        typed, fuels, "location_id", "sector_id", "fuel_type_id"
    )
