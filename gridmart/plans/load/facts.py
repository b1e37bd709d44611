"""Load staged records into the warehouse, for all seven tables or a single fact table."""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from gridmart.functions.periods import Calendar
from gridmart.model import CALENDAR, MACRO_MEASURES
from gridmart.operators.constraints import TableSpec
from gridmart.operators.reshape import union_by_name
from gridmart.plans.load.loader import (
    LoadResult,
    adopt_stored_tables,
    load_tables,
    get_warehouse,
)
from gridmart.plans.transform.facts import build_fact_generation, build_fact_macro
from gridmart.plans.transform.zones import Staged, build_star_schema
from gridmart.runtime import (
    Materializer,
    holding,
    create_local_relation,
    materialize,
    run_concurrently,
)
from gridmart.schema import (
    FACT_GENERATION,
    FACT_MACRO,
    FUEL_ATTRIBUTES,
    STORED_TABLE_NAMES,
)
from gridmart.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

_ROW_COUNT_COLUMNS = ("rows_before", "batch_rows", "rows_replaced", "rows_after")


class LoadAbortedError(RuntimeError):
    """Raised to deliberately abort a load before it is published."""


def _prepare_fact_batches(
    warehouse: Warehouse,
    data_dir: str,
    seed_specs: Iterable[TableSpec],
    build_batches: Callable[[], Mapping[TableSpec, DataFrame]],
    materializer: Materializer = materialize,
) -> dict[TableSpec, DataFrame]:
    """Build the batches and materialize the facts while seeding the warehouse from the stored tables."""

    def compute_batches() -> dict[TableSpec, DataFrame]:
        batches = dict(build_batches())
        fact_tasks = {
            spec: partial(materializer, df)
            for spec, df in batches.items()
            if spec.by_period
        }
        return batches | run_concurrently(warehouse.spark, fact_tasks)

    tasks = {
        "adopt": partial(adopt_stored_tables, warehouse, data_dir, seed_specs),
        "batches": compute_batches,
    }
    return run_concurrently(warehouse.spark, tasks)["batches"]


def _count_load_rows(
    load: LoadResult, batches: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Compute each table's pre-load, batch, replaced and post-load row counts in a single aggregation."""
    spark = load.after.warehouse.spark
    flag = lit(True)
    flagged_dfs = [
        create_local_relation(
            spark, [(spec.name,) for spec in batches], "table_name string"
        )
    ]
    for spec, batch in batches.items():
        table_name = lit(spec.name).alias("table_name")
        stored = load.before.read(spec)
        if spec.by_period:
            stored = stored.withColumn(
                "rows_replaced", col("period").isin(load.replaced_periods(spec))
            )
        else:
            stored = stored.join(
                batch.select(*spec.key, flag.alias("rows_replaced")),
                list(spec.key),
                "left",
            )
        flagged_dfs += [
            stored.select(table_name, flag.alias("rows_before"), "rows_replaced"),
            batch.select(table_name, flag.alias("batch_rows")),
            load.after.read(spec).select(table_name, flag.alias("rows_after")),
        ]
    return (
        union_by_name(flagged_dfs)
        .groupBy("table_name")
        .agg(*(count_if(column).alias(column) for column in _ROW_COUNT_COLUMNS))
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Load staged records into the star schema at `<out_dir>/warehouse` and return row counts per table.

    A new warehouse is seeded from the stored tables.
    """
    warehouse = get_warehouse(spark, out_dir)
    staged = Staged.from_records(spark, data_dir, calendar)
    # Spark knows a persisted batch is partitioned by key, so the duplicate key check needs no shuffle.
    with holding() as persist:
        batches = _prepare_fact_batches(
            warehouse,
            data_dir,
            STORED_TABLE_NAMES,
            lambda: build_star_schema(staged, calendar, persist),
            persist,
        )
        return materialize(_count_load_rows(load_tables(warehouse, batches), batches))


def replace_generation_periods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Overwrite the generation fact's partitions for the months in the batch. Other months are not rewritten."""
    warehouse = get_warehouse(spark, out_dir)
    batch = {FACT_GENERATION: build_fact_generation(spark, data_dir, calendar)}
    load = load_tables(
        warehouse, _prepare_fact_batches(warehouse, data_dir, batch, lambda: batch)
    )
    return load.after.read(FACT_GENERATION).select(
        *FACT_GENERATION.key, *FUEL_ATTRIBUTES, "net_generation_mwh"
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Verify failure recovery on the storage under `out_dir` by aborting and rerunning a macro fact load.

    The abort happens at the worst-case point: after the new months are written but before they are published.
    Raises if the aborted load changes what readers see; otherwise returns the table after the rerun.
    """
    warehouse = get_warehouse(spark, out_dir)
    batch = {FACT_MACRO: build_fact_macro(spark, data_dir, calendar)}
    batches = _prepare_fact_batches(warehouse, data_dir, batch, lambda: batch)
    initial_snapshot = warehouse.current()

    def abort_load(draft: Draft) -> None:
        raise LoadAbortedError(
            f"stopped after writing {len(draft.periods_changed_since(initial_snapshot, FACT_MACRO))} months"
        )

    try:
        load_tables(warehouse, batches, approve=abort_load)
    except LoadAbortedError as exc:
        log.info("load of %s %s", FACT_MACRO.name, exc)
    if warehouse.current().folders != initial_snapshot.folders:
        raise RuntimeError(
            f"a stopped load changed what readers of {warehouse.root} see"
        )
    loaded = load_tables(warehouse, batches).after.read(FACT_MACRO)
    return loaded.select(*FACT_MACRO.key, "country_name", *MACRO_MEASURES)
