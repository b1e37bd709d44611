"""Spot checks of the loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridmart.model import MEASURES, TOTAL_SECTOR
from gridmart.operators.profiling import summarize_coverage, rank_members_by_count
from gridmart.operators.quartiles import describe
from gridmart.operators.reshape import union_by_name
from gridmart.runtime import create_local_relation
from gridmart.schema import FACT_GENERATION, FACT_MACRO, FACT_RETAIL, STORED_TABLE_NAMES
from gridmart.sources.tables import read_table, get_stored_types


def describe_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored column with its position and type from the file schema and nullability from the table spec."""
    columns = [
        (table_name, column_name, position, data_type, column_name not in spec.not_null)
        for spec, table_name in STORED_TABLE_NAMES.items()
        for position, (column_name, data_type) in enumerate(
            get_stored_types(spark, data_dir, spec), start=1
        )
    ]
    ddl = "table_name string, column_name string, ordinal_position int, data_type string, is_nullable boolean"
    return create_local_relation(spark, columns, ddl)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, with exact quartiles, for each of the retail fact's eight measures."""
    return describe(read_table(spark, data_dir, FACT_RETAIL), MEASURES)


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of inflation per economy and price per sector in the retail fact."""
    retail_rows = read_table(spark, data_dir, FACT_RETAIL)
    total_sector_rows = retail_rows.where(col("sector_id") == TOTAL_SECTOR)
    checks = {
        "cpi_by_country": summarize_coverage(
            total_sector_rows.withColumnRenamed("country_code", "member"),
            ["member"],
            "cpi_pct_yoy",
        ),
        "price_by_sector": summarize_coverage(
            retail_rows.withColumnRenamed("sector_id", "member"),
            ["member"],
            "price_cents_kwh",
        ),
    }
    return union_by_name(
        check.select(lit(name).alias("check_name"), "*")
        for name, check in checks.items()
    )


def member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sectors, fuel categories and economies in the fact tables by row count."""
    dimensions = {
        "sector": (FACT_RETAIL, "sector_id"),
        "fuel_category": (FACT_GENERATION, "fuel_category"),
        "country": (FACT_MACRO, "country_code"),
    }
    members = union_by_name(
        read_table(spark, data_dir, fact).select(
            lit(name).alias("dimension"), col(member_col).alias("member")
        )
        for name, (fact, member_col) in dimensions.items()
    )
    return rank_members_by_count(members, ["dimension"], "member")
