"""Upsert individual dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridmart.functions.text import has_valid_length
from gridmart.model import CODE_LENGTH
from gridmart.operators.constraints import TableSpec, require_valid
from gridmart.operators.dedup import keep_last
from gridmart.plans.load.loader import merge_dimension, get_warehouse
from gridmart.plans.transform.dimensions import (
    build_country_members,
    build_sector_members,
)
from gridmart.runtime import materialize
from gridmart.schema import DIM_COUNTRY, DIM_SECTOR, ECONOMIES, RETAIL_RECORDS
from gridmart.sources.tables import read_table


def _upsert_dimension(
    spec: TableSpec, seed_rows: DataFrame, members: DataFrame, out_dir: str | None
) -> DataFrame:
    """Upsert `members` into a warehouse dimension, starting from `seed_rows` if the table does not exist."""
    draft = get_warehouse(members.sparkSession, out_dir).begin()
    merged = materialize(
        merge_dimension(
            spec, draft.read(spec) if draft.has(spec) else seed_rows, members
        )
    )
    require_valid(merged.sparkSession, {spec: merged})
    draft.overwrite(spec, merged)
    draft.publish()
    return merged


def upsert_sector_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert sectors from the staged retail records, using each sector's latest name even if it is null."""
    records = read_table(spark, data_dir, RETAIL_RECORDS).where(
        has_valid_length("sectorid", CODE_LENGTH)
    )
    sectors = records.select(
        "record_id", col("sectorid").alias("sector_id"), "sector_name"
    )
    # This hash aggregate leaves only a few distinct names, so the deduplication sort is cheap.
    distinct_names = sectors.groupBy("sector_id", "sector_name").agg(
        F.max("record_id").alias("record_id")
    )
    members = keep_last(distinct_names, DIM_SECTOR.key, ["record_id"]).drop("record_id")
    return _upsert_dimension(DIM_SECTOR, build_sector_members(spark), members, out_dir)


def upsert_country_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert current economies into the country dimension. Existing IDs are preserved; new codes get higher IDs."""
    members = build_country_members(read_table(spark, data_dir, ECONOMIES))
    merged = _upsert_dimension(
        DIM_COUNTRY, read_table(spark, data_dir, DIM_COUNTRY), members, out_dir
    )
    stored_id = when(col("change") != "inserted", col("country_id"))
    return merged.select(
        "country_id", stored_id.alias("stored_id"), *ECONOMIES.columns, "change"
    )
