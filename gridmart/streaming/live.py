"""Incremental maintenance of fact tables and views. Cost must scale with the change, not the table history.

Each month of a large fact table is hash-bucketed by economy. A batch reads and rewrites only the
buckets it changes, and views are aggregated from subtotals stored per bucket.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    concat,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from gridmart.functions.periods import Calendar
from gridmart.operators.constraints import TableSpec
from gridmart.operators.dedup import keep_last
from gridmart.plans.load.views import View
from gridmart.runtime import create_local_relation, materialize
from gridmart.sources.warehouse import Draft, month_of_part, part_name

ECONOMIES_PER_BUCKET = 250_000
# Source record metadata stored with each row, for comparison with later incoming records.
LINEAGE_COLUMNS = {"extracted_at": "timestamp_ntz", "record_id": "bigint"}


def bucket_count(economies_df: DataFrame, bucket_economies: int) -> int:
    """Return the number of buckets per month, rounded up to a power of two so it rarely changes."""
    return 1 << (max(economies_df.count() - 1, 0) // bucket_economies).bit_length()


def get_latest_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate by key, keeping the latest extract and breaking ties by earliest arrival (lowest `record_id`)."""
    return keep_last(df, spec.key[::-1], ["extracted_at", bitwise_not("record_id")])


class LiveTable:
    """An incrementally updated fact table in a draft. The last key column identifies the economy.

    A month that is unbucketed, or has a different bucket count, is rebucketed on its first update.
    """

    def __init__(self, draft: Draft, spec: TableSpec, num_buckets: int):
        self.draft = draft
        self.spec = spec
        self.economy = spec.key[-1]
        self._suffix = f"of{num_buckets}" if num_buckets > 1 else None
        self._bucket = concat(
            pmod(xxhash64(self.economy), num_buckets).cast("string"), lit(self._suffix)
        )

    def winners(self, incoming_df: DataFrame) -> DataFrame:
        """Return incoming rows that are new or more recent than the stored row.

        Expects one row per key. Any incoming row supersedes a batch-loaded row.
        """
        incoming_df = materialize(incoming_df)
        if not self.draft.parts(self.spec):
            return incoming_df
        row_version = struct("extracted_at", bitwise_not("record_id").alias("turn"))
        existing_df = self.draft.read_parts(
            self.spec, self._holding(self._parts_of(incoming_df))
        )
        joined_df = incoming_df.join(
            existing_df.select(*self.spec.key, row_version.alias("_stored")),
            list(self.spec.key),
            "left",
        )
        return materialize(
            joined_df.where(isnull("_stored") | (row_version > col("_stored"))).drop(
                "_stored"
            )
        )

    def rows_of(self, economies_df: DataFrame) -> DataFrame:
        """Return all stored rows for the given economies, scanning only their buckets."""
        parts = []
        if months := self.draft.periods(self.spec):
            buckets = [
                bucket
                for (bucket,) in economies_df.select(self._bucket).distinct().collect()
            ]
            parts = [
                f"{month}/bucket={bucket}" if bucket else month
                for month in months
                for bucket in buckets
            ]
        existing_df = self.draft.read_parts(self.spec, self._holding(parts)).select(
            *self.spec.columns
        )
        return existing_df.join(
            economies_df.select(self.economy), self.economy, "left_semi"
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert already checkpointed rows by key, leaving all other rows unchanged."""
        if not (parts := self._parts_of(updates_df)) and self.draft.has(self.spec):
            return
        affected_parts = self._holding(parts)
        updates_df = self.spec.conform(updates_df)
        unchanged_df = self.draft.read_parts(self.spec, affected_parts).join(
            updates_df, list(self.spec.key), "left_anti"
        )
        merged_df = updates_df.unionByName(unchanged_df.drop("bucket"))
        self.draft.replace_parts(
            self.spec, affected_parts, merged_df, self._bucket if self._suffix else None
        )

    def upsert_changed(self, updates_df: DataFrame, existing_df: DataFrame) -> None:
        """Upsert the rows of `updates_df` that have no exact match in `existing_df`."""
        row_struct = struct(*self.spec.columns).alias("row")
        changed_df = (
            self.spec.conform(updates_df)
            .select(row_struct)
            .join(existing_df.select(row_struct), "row", "left_anti")
        )
        self.upsert(materialize(changed_df.select("row.*")))

    def refresh(self, view: View, calendar: Calendar) -> None:
        """Refresh a view incrementally, reaggregating only partitions written by any job since its last refresh."""
        draft = self.draft
        spark = self.draft.warehouse.spark
        parts = self.draft.parts(self.spec)
        # Small enough to broadcast: one row per month and bucket.
        current_parts_df = broadcast(
            create_local_relation(
                spark, list(parts.items()), "part string, folder string"
            )
        )

        def compute_subtotals(selected_parts: Collection[str]) -> DataFrame:
            part_col = part_name(col("bucket")).alias("part")
            return view.subtotals(
                draft.read_parts(self.spec, selected_parts), part_col
            ).join(current_parts_df, "part")

        subtotals_spec = TableSpec(
            f"{view.table.name}_subtotals", dict(compute_subtotals([]).dtypes)
        )
        valid_subtotals_df = draft.read(subtotals_spec).join(
            current_parts_df, current_parts_df.columns, "left_semi"
        )
        aggregated_parts = (
            valid_subtotals_df.select("part").distinct().collect()
            if draft.has(subtotals_spec)
            else []
        )
        stale_parts = parts.keys() - {row.part for row in aggregated_parts}
        if stale_parts or not draft.has(subtotals_spec):
            draft.overwrite(
                subtotals_spec,
                valid_subtotals_df.unionByName(compute_subtotals(stale_parts)),
            )
            draft.overwrite(
                view.table, view.add_up(draft.read(subtotals_spec), calendar)
            )

    def _parts_of(self, df: DataFrame) -> list[str]:
        return [
            part for (part,) in df.select(part_name(self._bucket)).distinct().collect()
        ]

    def _holding(self, parts: Collection[str]) -> list[str]:
        """Return the stored partitions that may contain rows belonging to `parts`."""
        parts, months = set(parts), set(map(month_of_part, parts))
        return [
            part
            for part in self.draft.parts(self.spec)
            if part in parts
            or month_of_part(part) in months
            and not (self._suffix and part.endswith(self._suffix))
        ]
