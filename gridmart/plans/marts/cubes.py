"""Macro, retail and generation cubes. Their fact tables have different grains and are never merged."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridmart.functions.periods import quarter_of, year_of
from gridmart.model import CONSUMER_SECTORS, OTHER_FUEL, TOTAL_SECTOR, UNKNOWN
from gridmart.operators.constraints import TableSpec
from gridmart.operators.cube import Cube, DimensionLookup, mean, row_count, total
from gridmart.schema import DIM_COUNTRY, FACT_GENERATION, FACT_MACRO, FACT_RETAIL
from gridmart.sources.tables import read_table

TIME_HIERARCHY = ("year", "quarter", "period")
GEOGRAPHY_HIERARCHY = ("region", "country_code")
FUEL_HIERARCHY = ("fuel_category", "fuel_name")


def _read_fact_with_date_parts(
    spark: SparkSession, data_dir: str, fact: TableSpec
) -> DataFrame:
    return read_table(spark, data_dir, fact).withColumns(
        {"year": year_of(), "quarter": quarter_of()}
    )


def _period_range_filter(where: Mapping[str, Collection]) -> Column:
    """Convert a query's year and quarter filters into range predicates on `period`."""
    years = where.get("year", ())
    quarters = where.get("quarter", ())
    if not years or not all(isinstance(value, int) for value in (*years, *quarters)):
        return lit(True)
    month_ranges = [(3 * quarter - 2, 3 * quarter) for quarter in quarters] or [(1, 12)]
    period_ranges = (
        [f"{year:04d}-{month:02d}" for month in bounds]
        for year in years
        for bounds in month_ranges
    )
    return reduce(or_, (col("period").between(*bounds) for bounds in period_ranges))


def build_region_lookup(spark: SparkSession, data_dir: str) -> DimensionLookup:
    """Build a region lookup from the country dimension. Null regions and unmatched economies map to Unknown."""
    return DimensionLookup(
        lambda: read_table(spark, data_dir, DIM_COUNTRY),
        "country_code",
        {"region": UNKNOWN},
    )


def macro_mart(spark: SparkSession, data_dir: str) -> Cube:
    """Build the cube of mean indicator values by time and geography."""
    return Cube(
        facts=_read_fact_with_date_parts(spark, data_dir, FACT_MACRO),
        hierarchies={"time": TIME_HIERARCHY, "geography": GEOGRAPHY_HIERARCHY},
        measures={
            "row_count": row_count(),
            "avg_industrial_prod": mean("industrial_prod_usd"),
            "avg_cpi": mean("cpi_pct_yoy"),
            "avg_gdp": mean("gdp_current_usd_mn"),
            "avg_unemployment": mean("unemployment_rate"),
            "avg_exchange_rate": mean("exchange_rate_lcu_usd"),
        },
        lookup=build_region_lookup(spark, data_dir),
        prune=_period_range_filter,
        grain=FACT_MACRO.key,
    )


def retail_mart(spark: SparkSession, data_dir: str) -> Cube:
    """Build the cube of mean price and total sales by time, sector and geography. Cross-sector totals exclude ALL."""
    return Cube(
        facts=_read_fact_with_date_parts(spark, data_dir, FACT_RETAIL),
        hierarchies={
            "time": TIME_HIERARCHY,
            "sector": ("sector_id",),
            "geography": GEOGRAPHY_HIERARCHY,
        },
        measures={
            "row_count": row_count(),
            "avg_price": mean("price_cents_kwh"),
            "total_sales": total("retail_sales_mwh"),
        },
        lookup=build_region_lookup(spark, data_dir),
        prune=_period_range_filter,
        grain=FACT_RETAIL.key,
        total_members={"sector_id": TOTAL_SECTOR},
    )


def generation_mart(spark: SparkSession, data_dir: str) -> Cube:
    """Build the cube of total generation by fuel, time and geography."""
    return Cube(
        facts=_read_fact_with_date_parts(spark, data_dir, FACT_GENERATION).fillna(
            OTHER_FUEL, list(FUEL_HIERARCHY)
        ),
        hierarchies={
            "fuel": FUEL_HIERARCHY,
            "time": TIME_HIERARCHY,
            "geography": GEOGRAPHY_HIERARCHY,
        },
        measures={
            "row_count": row_count(),
            "total_generation": total("net_generation_mwh"),
        },
        lookup=build_region_lookup(spark, data_dir),
        prune=_period_range_filter,
    )


MARTS = {"macro": macro_mart, "retail": retail_mart, "generation": generation_mart}


def macro_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each indicator at every level of the time and geography hierarchies."""
    mart = macro_mart(spark, data_dir)
    return mart.query(
        [*TIME_HIERARCHY, *GEOGRAPHY_HIERARCHY],
        list(mart.measures),
        totals=["time", "geography"],
    )


def retail_cube(
    spark: SparkSession, data_dir: str, count_total_sector: bool = False
) -> DataFrame:
    """Return mean price and total sales at every level of the time hierarchy, per sector and across sectors.

    If `count_total_sector` is set, cross-sector totals include the ALL sector, which double-counts sales.
    """
    mart = retail_mart(spark, data_dir)
    if count_total_sector:
        mart = replace(mart, total_members={})
    return mart.query(
        [*TIME_HIERARCHY, "sector_id"], list(mart.measures), totals=["time", "sector"]
    )


def generation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total generation at every level of the fuel hierarchy, by year and month."""
    mart = generation_mart(spark, data_dir)
    return mart.query(
        [*FUEL_HIERARCHY, "year", "period"],
        list(mart.measures),
        totals=["fuel", "time"],
    )


def cube_slice_drilldown(
    spark: SparkSession,
    data_dir: str,
    cube: str = "retail",
    levels: Sequence[str] = ("sector_id", "region", "country_code", "quarter"),
    measures: Sequence[str] = ("avg_price", "total_sales"),
    where: Mapping[str, Collection] = MappingProxyType(
        {"year": (2022,), "sector_id": CONSUMER_SECTORS}
    ),
    totals: Collection[str] = ("geography", "time"),
) -> DataFrame:
    """Run an ad hoc query against one of the cubes.

    Defaults to quarterly price and sales for the consumer sectors in 2022, drilled down from region
    to economy, with subtotals.
    """
    if cube not in MARTS:
        raise ValueError(f"no cube named {cube!r}; there are {sorted(MARTS)}")
    return MARTS[cube](spark, data_dir).query(levels, measures, where, totals)
