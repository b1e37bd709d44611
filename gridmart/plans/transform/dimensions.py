"""Build the time, sector, fuel and country dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from gridmart.functions.periods import (
    Calendar,
    calendar_parts,
    first_day,
    month_name,
    quarter_label,
    season,
)
from gridmart.model import CALENDAR, SECTORS, UNKNOWN
from gridmart.operators.constraints import TableSpec
from gridmart.operators.ordering import number_rows
from gridmart.plans.transform.electricity import filter_core_fuels
from gridmart.runtime import create_local_relation
from gridmart.schema import (
    DIM_COUNTRY,
    DIM_FUEL_TYPE,
    DIM_SECTOR,
    DIM_TIME,
    ECONOMIES,
    FACT_GENERATION,
    FACT_MACRO,
    FACT_RETAIL,
    FUEL_CODES,
)
from gridmart.sources.tables import read_table


def build_time_members(spark: SparkSession, calendar: Calendar = CALENDAR) -> DataFrame:
    """Build one row per calendar month with its ID, date parts and labels."""
    return create_local_relation(
        spark, [(period,) for period in calendar.periods], "period string"
    ).select(
        calendar.time_id().alias("time_id"),
        "period",
        first_day().alias("period_date"),
        *calendar_parts(),
        month_name().alias("month_name"),
        quarter_label().alias("quarter_label"),
        season().alias("season"),
    )


def build_sector_members(spark: SparkSession) -> DataFrame:
    """Build one row per consumer sector, plus one for the all-sector total."""
    return create_local_relation(spark, list(SECTORS.items()), DIM_SECTOR.ddl)


def build_country_members(economies: DataFrame) -> DataFrame:
    """Return the economies with null regions and income groups defaulted to Unknown."""
    return economies.fillna(UNKNOWN, ["region", "income_group"])


def build_dimension_members(
    economies: DataFrame, fuel_codes: DataFrame, calendar: Calendar = CALENDAR
) -> dict[TableSpec, DataFrame]:
    """Build the current members of all four dimensions, without surrogate keys."""
    spark = economies.sparkSession
    return {
        DIM_TIME: DIM_TIME.conform(build_time_members(spark, calendar)),
        DIM_SECTOR: build_sector_members(spark),
        DIM_FUEL_TYPE: filter_core_fuels(fuel_codes),
        DIM_COUNTRY: build_country_members(economies),
    }


def with_surrogate_keys(spec: TableSpec, members: DataFrame) -> DataFrame:
    """Regenerate the surrogate key in natural key order, if the table defines one."""
    return (
        number_rows(members.drop(spec.surrogate), spec.key, spec.surrogate)
        if spec.surrogate
        else members
    )


def _with_fact_row_counts(
    dimension: DataFrame, facts: DataFrame, join_key: str
) -> DataFrame:
    joined = dimension.join(facts.groupBy(join_key).count(), join_key, "left")
    return joined.select(*dimension.columns, zeroifnull("count").alias("fact_rows"))


def build_time_dimension(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build the time dimension with labels and the retail fact row count for each month."""
    facts = read_table(spark, data_dir, FACT_RETAIL).where(calendar.contains())
    return _with_fact_row_counts(build_time_members(spark, calendar), facts, "period")


def build_fuel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core fuel dimension with surrogate keys in code order and generation fact row counts."""
    fuels = with_surrogate_keys(
        DIM_FUEL_TYPE, filter_core_fuels(read_table(spark, data_dir, FUEL_CODES))
    )
    return _with_fact_row_counts(
        fuels, read_table(spark, data_dir, FACT_GENERATION), "fuel_type_id"
    )


def build_country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension with surrogate keys in code order and macro fact row counts."""
    countries = with_surrogate_keys(
        DIM_COUNTRY, build_country_members(read_table(spark, data_dir, ECONOMIES))
    )
    return _with_fact_row_counts(
        countries, read_table(spark, data_dir, FACT_MACRO), "country_code"
    )
