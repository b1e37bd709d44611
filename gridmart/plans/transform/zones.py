"""Write the clean zone: the scheduled load's star schema and the analysis tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from gridmart.functions.periods import Calendar, parse_month, parse_month_label
from gridmart.functions.text import has_valid_length
from gridmart.model import CALENDAR, CODE_LENGTH, INDICATORS, MEASURES, SECTORS
from gridmart.operators.constraints import TableSpec
from gridmart.operators.joins import find_hot_keys, salted_join
from gridmart.operators.ordering import number_rows
from gridmart.operators.profiling import aggregate_per_column
from gridmart.operators.reshape import union_by_name
from gridmart.plans.transform.dimensions import (
    build_dimension_members,
    build_time_members,
    with_surrogate_keys,
)
from gridmart.plans.transform.electricity import (
    clean_generation_all_producers,
    build_raw_batches,
    clean_retail_revisions,
)
from gridmart.plans.transform.facts import (
    RECORD_ORDER,
    build_generation_fact,
    build_macro_lookup,
    build_macro_fact,
    build_monthly_macro,
    build_retail_fact,
    with_macro_measures,
)
from gridmart.plans.transform.indicators import (
    combine_indicators,
    parse_indicator_records,
)
from gridmart.runtime import (
    Materializer,
    BackgroundActions,
    create_local_relation,
    materialize,
    run_concurrently,
    side_work,
)
from gridmart.schema import (
    DIM_TIME,
    ECONOMIES,
    FACT_GENERATION,
    FACT_MACRO,
    FACT_RETAIL,
    FUEL_CODES,
    GENERATION_RECORDS,
    INDICATOR_RECORDS,
    RETAIL_RECORDS,
)
from gridmart.sources.csv_zone import (
    export,
    hand_over,
    read_csv,
    report_rejects,
    write_csv,
)
from gridmart.sources.storage import size_in_bytes
from gridmart.sources.tables import read_table
from gridmart.sources.zones import claim_zone

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Staged:
    """Staged inputs for building the star schema.

    `record_order` and `figure_order` define the ingestion order used for deduplication. `raw_figures` holds
    the unparsed indicator records behind `figures`, or None if staging already rejected those with invalid keys.
    """

    retail: DataFrame
    generation: DataFrame
    figures: DataFrame
    economies: DataFrame
    fuel_codes: DataFrame
    record_order: Sequence[str] = RECORD_ORDER
    figure_order: Sequence[str] = RECORD_ORDER
    raw_figures: DataFrame | None = None

    @classmethod
    def from_records(
        cls, spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
    ) -> "Staged":
        """Read the staged record tables and reference tables from `data_dir`."""
        indicators = read_table(spark, data_dir, INDICATOR_RECORDS)
        return cls(
            retail=read_table(spark, data_dir, RETAIL_RECORDS),
            generation=read_table(spark, data_dir, GENERATION_RECORDS),
            figures=parse_indicator_records(indicators, calendar),
            economies=read_table(spark, data_dir, ECONOMIES),
            fuel_codes=read_table(spark, data_dir, FUEL_CODES),
            raw_figures=indicators,
        )


def build_star_schema(
    staged: Staged,
    calendar: Calendar = CALENDAR,
    materializer: Materializer = materialize,
) -> dict[TableSpec, DataFrame]:
    """Build the members of the four dimensions and the rows of the three fact tables.

    The monthly macro measures are materialized once because two facts depend on them.
    """
    monthly_macro = materializer(
        build_monthly_macro(staged.figures, staged.figure_order)
    )
    order_by = staged.record_order
    return {
        **build_dimension_members(staged.economies, staged.fuel_codes, calendar),
        FACT_RETAIL: build_retail_fact(
            staged.retail, monthly_macro, staged.economies, order_by, calendar
        ),
        FACT_GENERATION: build_generation_fact(
            staged.generation, staged.economies, staged.fuel_codes, order_by, calendar
        ),
        FACT_MACRO: build_macro_fact(monthly_macro, staged.economies),
    }


def _filter_invalid_keys(
    records: DataFrame, parsed_month: Column, is_valid_member: Column
) -> DataFrame:
    reason = (
        when(parsed_month.isNull(), "bad_period")
        .when(isnull("area"), "no_area")
        .when(~is_valid_member, "bad_member")
    )
    return records.withColumn("reason", reason).where(isnotnull("reason"))


def _find_rejected_records(staged: Staged) -> dict[str, DataFrame]:
    """Return each fact's records with invalid keys, including the key columns and the first rejection `reason`."""
    rejected = {
        fact.name: _filter_invalid_keys(
            records, parse_month("period"), has_valid_length("member", CODE_LENGTH)
        )
        for fact, records in build_raw_batches(staged.retail, staged.generation).items()
    }
    if staged.raw_figures is not None:
        column_mapping = {
            "period_raw": "period",
            "country": "area",
            "indicator": "member",
        }
        records = staged.raw_figures.withColumnsRenamed(column_mapping)
        rejected[FACT_MACRO.name] = _filter_invalid_keys(
            records, parse_month_label("period"), col("member").isin(*INDICATORS)
        )
    return rejected


def set_aside_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged records that the transform rejects for having an invalid fact key."""
    return union_by_name(
        records.select(
            lit(name).alias("table_name"),
            "record_id",
            "period",
            "area",
            "member",
            "reason",
        ).distinct()
        for name, records in _find_rejected_records(
            Staged.from_records(spark, data_dir)
        ).items()
    )


def write_star_schema(
    staged: Staged,
    clean_dir: str,
    exports: BackgroundActions,
    calendar: Calendar = CALENDAR,
) -> dict[TableSpec, DataFrame]:
    """Materialize the seven tables and use `exports` to overwrite each one's CSV folder under `clean_dir`.

    Records with invalid keys are quarantined in `<clean_dir>/set_aside` instead of failing the load.
    """

    def export_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        return export(
            spec.conform(with_surrogate_keys(spec, df)),
            f"{clean_dir}/{spec.name}",
            exports,
        )

    for name, records in _find_rejected_records(staged).items():
        message = f"records have a key that {name} cannot hold"
        exports.start(
            partial(report_rejects, records, f"{clean_dir}/set_aside/{name}", message)
        )
    export_tasks = {
        spec: partial(export_table, spec, df)
        for spec, df in build_star_schema(staged, calendar).items()
    }
    return run_concurrently(staged.economies.sparkSession, export_tasks)


def transform_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write the star schema to `<out_dir>/clean` and return row and null counts for every written column."""
    clean_dir = claim_zone(spark, out_dir, "clean")
    with side_work(spark) as exports:
        tables = write_star_schema(
            Staged.from_records(spark, data_dir, calendar), clean_dir, exports, calendar
        )
    written = {
        spec: read_csv(spark, f"{clean_dir}/{spec.name}", spec.ddl) for spec in tables
    }

    def profile_table(spec: TableSpec) -> DataFrame:
        def count_null_or_empty(name: str) -> Column:
            return count_if(
                isnull(
                    nullif(name, lit("")) if spec.columns[name] == "string" else name
                )
            )

        counts = aggregate_per_column(
            written[spec], [], list(spec.columns), {"null_count": count_null_or_empty}
        )
        return counts.select(
            lit(spec.name).alias("table_name"), "column_name", "row_count", "null_count"
        )

    return union_by_name(map(profile_table, written))


def _build_retail_fact_with_ids(
    records: DataFrame, indicators: DataFrame, economies: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the retail fact with all revisions, salting the join because repeatedly extracted areas remain hot keys."""
    revisions = clean_retail_revisions(records, list(SECTORS)).withColumnRenamed(
        "state_id", "country_code"
    )
    macro_lookup = build_macro_lookup(
        indicators.withColumnRenamed("country", "country_name"), economies
    )
    joined = salted_join(
        revisions,
        macro_lookup,
        "country_code",
        find_hot_keys(records, "stateid"),
        spread_by="record_id",
    )
    fact_rows = with_macro_measures(joined).select(
        "record_id",
        "period",
        calendar.time_id().alias("time_id"),
        "country_code",
        "sector_id",
        *MEASURES,
    )
    return number_rows(fact_rows, ["record_id"], "fact_id")


def write_analysis_tables(
    spark: SparkSession, data_dir: str, zone: str, calendar: Calendar = CALENDAR
) -> dict[str, DataFrame]:
    """Write the analysis tables and their `manifest` to `zone` and return the tables as written."""
    economies = read_table(spark, data_dir, ECONOMIES)
    members = build_dimension_members(
        economies, read_table(spark, data_dir, FUEL_CODES), calendar
    )
    members[DIM_TIME] = build_time_members(spark, calendar)
    written, manifest_rows = {}, []

    def write_table(name: str, df: DataFrame) -> None:
        observation = Observation()
        written[name] = hand_over(
            df.observe(observation, count("*").alias("rows")), f"{zone}/{name}"
        )
        manifest_rows.append(
            (name, observation.get["rows"], size_in_bytes(spark, f"{zone}/{name}"))
        )

    def write_dimension(spec: TableSpec) -> None:
        write_table(spec.name, with_surrogate_keys(spec, members[spec]))

    with side_work(spark) as background_writes:
        background_writes.start(
            partial(
                write_table,
                "generation",
                clean_generation_all_producers(spark, data_dir),
            )
        )
        for spec in members:
            background_writes.start(partial(write_dimension, spec))
        indicators = materialize(combine_indicators(spark, data_dir, calendar))
        background_writes.start(partial(write_table, "indicators", indicators))
        records = read_table(spark, data_dir, RETAIL_RECORDS)
        write_table(
            "fact_retail",
            _build_retail_fact_with_ids(records, indicators, economies, calendar),
        )
    for row in sorted(manifest_rows):
        log.info("wrote %s: %d rows, %d bytes", *row)
    manifest = create_local_relation(
        spark,
        sorted(manifest_rows),
        "table_name string, row_count bigint, size_bytes bigint",
    )
    write_csv(manifest, f"{zone}/manifest")
    return written


def build_clean_zone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write the analysis tables as CSV to `<out_dir>/analysis` and return the retail fact with surrogate keys.

    Unlike the scheduled load's fact, it keeps every distinct revision and rows without a valid period.
    The `manifest` folder lists each table's row count and size in bytes.
    """
    return write_analysis_tables(
        spark, data_dir, claim_zone(spark, out_dir, "analysis"), calendar
    )["fact_retail"]
