"""Core load logic: validate all batches, write all tables, then publish them atomically."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from gridmart.functions.periods import month_number
from gridmart.operators.constraints import TableSpec, require_valid
from gridmart.operators.merge import upsert, upsert_with_ids
from gridmart.plans.transform.dimensions import with_surrogate_keys
from gridmart.runtime import resolve_output_folder, run_concurrently
from gridmart.schema import DIM_TIME, FACT_GENERATION, FACT_RETAIL, STORED_TABLE_NAMES
from gridmart.sources.tables import has_table, read_table
from gridmart.sources.warehouse import Draft, Snapshot, Warehouse


@dataclass(frozen=True)
class LoadResult:
    """Warehouse snapshots from before and after a successful load."""

    before: Snapshot
    after: Snapshot

    def replaced_periods(self, fact: TableSpec) -> list[str]:
        """Return the months of `fact` that were in the loaded batch."""
        return self.after.periods_changed_since(self.before, fact)


def get_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Return the warehouse under a job's output folder."""
    return Warehouse(spark, f"{resolve_output_folder(spark, out_dir)}/warehouse")


def adopt_stored_tables(
    warehouse: Warehouse,
    data_dir: str,
    specs: Iterable[TableSpec] = tuple(STORED_TABLE_NAMES),
) -> None:
    """Seed missing warehouse tables by copying the stored tables from `data_dir`, where available."""
    spark, draft = warehouse.spark, warehouse.begin()
    if missing_specs := [
        spec
        for spec in specs
        if not draft.has(spec) and has_table(spark, data_dir, spec)
    ]:
        copy_tasks = {
            spec: partial(draft.overwrite, spec, read_table(spark, data_dir, spec))
            for spec in missing_specs
        }
        run_concurrently(spark, copy_tasks)
        draft.publish()


def merge_dimension(
    spec: TableSpec, stored: DataFrame, members: DataFrame
) -> DataFrame:
    """Upsert `members` into a dimension and return the result, with each row's change type in `change`."""
    if spec.surrogate:
        return upsert_with_ids(stored, members, spec.key, spec.surrogate)
    return upsert(stored, members, spec.key)


def month_numbering(stored: Snapshot) -> Callable[[DataFrame], DataFrame]:
    """Return a function that aligns `time_id` with the warehouse's existing month numbering.

    The first rows stored with an ID set the numbering permanently, so a load with a different calendar
    cannot reassign an ID to another month. Months before the original calendar get IDs from 0 downwards.
    """
    for spec in filter(stored.has, (DIM_TIME, FACT_RETAIL, FACT_GENERATION)):
        rows_with_id = stored.read(spec).where(isnotnull("time_id"))
        if offset_row := rows_with_id.select(month_number() - col("time_id")).first():
            time_id = when(
                isnotnull("time_id"), month_number().cast("bigint") - offset_row[0]
            )
            return lambda df: (
                df.withColumn("time_id", time_id) if "time_id" in df.columns else df
            )
    return lambda df: df


def write_dimension(draft: Draft, spec: TableSpec, members: DataFrame) -> None:
    """Upsert `members` into a dimension, creating the table if it does not exist."""
    merged = (
        merge_dimension(spec, draft.read(spec), members)
        if draft.has(spec)
        else with_surrogate_keys(spec, members)
    )
    draft.overwrite(spec, merged)


def load_tables(
    warehouse: Warehouse,
    batches: Mapping[TableSpec, DataFrame],
    approve: Callable[[Draft], None] | None = None,
) -> LoadResult:
    """Atomically upsert the dimensions and overwrite the fact partitions for the months in the batches.

    Missing tables are created. Each batch is read twice, for validation and for writing, so it should be
    materialized. `approve` receives the written but unpublished draft and can abort the load by raising.
    The load is idempotent: reloading the same batches changes no rows.
    """
    draft = warehouse.begin()
    before = Snapshot(warehouse, draft.version, dict(draft.folders))
    # The warehouse assigns surrogate keys, so a batch's own IDs may be invalid or missing.
    batches_to_validate = {
        replace(spec, surrogate=None): batch for spec, batch in batches.items()
    }
    tasks = {
        "check": partial(require_valid, warehouse.spark, batches_to_validate),
        "months": partial(month_numbering, before),
    }
    align_time_ids = run_concurrently(warehouse.spark, tasks)["months"]

    def write_table(spec: TableSpec) -> None:
        if spec.by_period:
            draft.replace_periods(spec, align_time_ids(batches[spec]))
        else:
            write_dimension(draft, spec, align_time_ids(batches[spec]))

    run_concurrently(
        warehouse.spark, {spec: partial(write_table, spec) for spec in batches}
    )
    if approve:
        approve(draft)
    return LoadResult(before, draft.publish())
