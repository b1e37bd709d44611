"""Versioned Parquet tables with atomic multi-table commits.

A load never modifies existing files. It writes new folders under `tables/`, then publishes a small
JSON manifest under `versions/` that maps each table, or each month of a fact table, to its folder.
Readers use the latest version, so a load that fails before publishing is invisible, and replacing
some months does not rewrite the others. Superseded folders are left to the storage retention
policy; `Warehouse.unused_folders` lists them. Manifests must never be deleted.
"""

import json
import re
import time
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection
from copy import deepcopy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from gridmart.operators.constraints import TableSpec
from gridmart.operators.reshape import union_by_name
from gridmart.runtime import create_local_relation
from gridmart.sources import storage

# Folder names are prefixed with the version that will publish them.
_FOLDER_PATTERN = re.compile(r"(?:(\d+)-)?.*")
# Number of appended parts at one level that are compacted into a single part at the next level.
_MERGED_PARTS = 8


def month_of_part(part: str) -> str:
    """Return the month of a fact table partition, dropping any bucket suffix."""
    return part.partition("/")[0]


def part_name(bucket: Column) -> Column:
    """Build a fact row's partition name: its month, followed by `bucket` if not null."""
    return concat_ws("/bucket=", "period", bucket)


class ConcurrentLoadError(RuntimeError):
    """Another load was published after this one began."""


class Warehouse:
    """Versioned tables under one root folder. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> "Snapshot":
        """Return the latest published snapshot, or an empty version 0 before the first load."""
        # Versions are contiguous, so an exponential search finds the latest without listing them all.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )
        return Snapshot(self, version, self._folders(version))

    def begin(self) -> "Draft":
        """Begin a transaction from the latest published snapshot."""
        current = self.current()
        return Draft(self, current.version, current.folders)

    def version_file(self, version: int) -> str:
        """Return the manifest path for a version, whether or not it has been published."""
        return f"{self.root}/versions/{version:08d}.json"

    def unused_folders(self, reading_hours: float = 24) -> list[str]:
        """List folders that are safe to delete: superseded, or orphaned by loads that can no longer publish.

        Excludes folders that an in-progress load may still publish, and folders of versions that were
        current within the last `reading_hours`, since a running query may still be reading them.
        """
        latest_version = self.current().version
        referenced_folders = set()
        for version in range(latest_version, 0, -1):
            referenced_folders.update(
                folder
                for parts in self._folders(version).values()
                for folder in parts.values()
            )
            if (
                storage.modified_at(self.spark, self.version_file(version))
                <= time.time() - 3600 * reading_hours
            ):
                break
        return [
            f"{self.root}/tables/{table}/{folder}"
            for table in storage.list_names(self.spark, f"{self.root}/tables")
            for folder in storage.list_names(self.spark, f"{self.root}/tables/{table}")
            if folder not in referenced_folders
            and int(_FOLDER_PATTERN.match(folder)[1] or 0) <= latest_version
        ]

    def _lacks(self, version: int) -> bool:
        return not storage.exists(self.spark, self.version_file(version))

    def _folders(self, version: int) -> dict[str, dict[str, str]]:
        return (
            json.loads(storage.read_text(self.spark, self.version_file(version)))
            if version
            else {}
        )


class Snapshot:
    """The tables as of one version, isolated from later loads.

    `folders` maps each table to its parts and each part to its folder. The parts of a fact table are
    its partitions (months, or buckets within a month); other tables have one part per write.
    """

    def __init__(
        self, warehouse: Warehouse, version: int, folders: dict[str, dict[str, str]]
    ):
        self.warehouse = warehouse
        self.version = version
        self.folders = folders

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""
        return spec.name in self.folders

    def parts(self, spec: TableSpec) -> dict[str, str]:
        """Return a mapping from the table's parts to their folders."""
        return self.folders.get(spec.name, {})

    def periods(self, spec: TableSpec) -> list[str]:
        """Return the months for which a fact table has rows."""
        return sorted(set(map(month_of_part, self.parts(spec))))

    def periods_changed_since(self, baseline: "Snapshot", spec: TableSpec) -> list[str]:
        """Return the months of a fact table written since the `baseline` snapshot."""
        return sorted(
            {
                month_of_part(part)
                for part, _ in self.parts(spec).items() - baseline.parts(spec).items()
            }
        )

    def read(
        self, spec: TableSpec, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or selected months of a fact table. A missing table yields an empty DataFrame."""
        if spec.by_period:
            parts = [
                part
                for part in self.parts(spec)
                if periods is None or month_of_part(part) in periods
            ]
            return self.read_parts(spec, parts).select(*spec.columns)
        spark = self.warehouse.spark
        paths = [self._path(spec, folder) for folder in self.parts(spec).values()]
        return (
            spark.read.schema(spec.ddl).parquet(*paths)
            if paths
            else create_local_relation(spark, [], spec.ddl)
        )

    def read_parts(self, spec: TableSpec, parts: Collection[str]) -> DataFrame:
        """Read the given fact table partitions, adding a `bucket` column that is null for unbucketed months."""
        spark = self.warehouse.spark
        ddl = f"{spec.ddl}, bucket string"
        paths_by_base = defaultdict(list)
        for part in parts:
            base = self._path(spec, self.parts(spec)[part])
            paths_by_base[base].append(f"{base}/period={part}")
        scans = [
            spark.read.schema(ddl).option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        return union_by_name(scans or [create_local_relation(spark, [], ddl)])

    def _path(self, spec: TableSpec, folder: str) -> str:
        return f"{self.warehouse.root}/tables/{spec.name}/{folder}"


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which stay invisible to others until published.

    Different tables may be written from different threads.
    """

    def overwrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Create the table, or replace all its rows."""
        self.folders[spec.name] = self._write(spec, df)

    def replace_periods(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the months present in `df`, leaving other months unchanged."""
        if not spec.by_period:
            raise ValueError(f"{spec.name} is not stored by period")
        new_parts = self._write(spec, df)
        self._swap(
            spec,
            [part for part in self.parts(spec) if month_of_part(part) in new_parts],
            new_parts,
        )

    def replace_parts(
        self,
        spec: TableSpec,
        parts: Collection[str],
        df: DataFrame,
        bucket: Column | None,
    ) -> None:
        """Replace the given fact table partitions with `df`, subpartitioning months by `bucket` if provided."""
        self._swap(spec, parts, self._write(spec, df, bucket))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to a table that is not partitioned by period.

        Tiered compaction of small parts keeps both the part count and write amplification logarithmic
        in the number of appends. A part's name ends in one `+` per compaction level.
        """
        if spec.by_period:
            raise ValueError(
                f"{spec.name} is stored by period; replace its months instead"
            )
        parts_to_compact, level = {}, 0
        while (
            len(
                level_parts := [
                    part for part in self.parts(spec) if part.count("+") == level
                ]
            )
            >= _MERGED_PARTS - 1
        ):
            parts_to_compact, level = (
                parts_to_compact
                | {part: self.parts(spec)[part] for part in level_parts},
                level + 1,
            )
        if parts_to_compact:
            existing_df = Snapshot(
                self.warehouse, self.version, {spec.name: parts_to_compact}
            ).read(spec)
            df = existing_df.unionByName(spec.conform(df))
        self._swap(
            spec,
            parts_to_compact,
            {
                part + "+" * level: folder
                for part, folder in self._write(spec, df).items()
            },
        )

    def publish(self) -> Snapshot:
        """Commit all writes atomically and return the new snapshot."""
        version = self.version + 1
        manifest = json.dumps(self.folders, indent=1, sort_keys=True)
        try:
            storage.create_text_atomically(
                self.warehouse.spark, self.warehouse.version_file(version), manifest
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"version {version} of {self.warehouse.root} exists already"
            ) from error
        return Snapshot(self.warehouse, version, deepcopy(self.folders))

    def _swap(
        self, spec: TableSpec, old_parts: Collection[str], new_parts: dict[str, str]
    ) -> None:
        parts = self.parts(spec)
        self.folders[spec.name] = {
            part: parts[part] for part in parts.keys() - old_parts
        } | new_parts

    def _write(
        self, spec: TableSpec, df: DataFrame, bucket: Column | None = None
    ) -> dict[str, str]:
        spark = self.warehouse.spark
        folder = f"{self.version + 1:08d}-{uuid.uuid4().hex}"
        path = self._path(spec, folder)
        conformed_df = spec.conform(df)
        if not spec.by_period:
            conformed_df.write.parquet(path)
            return {folder: folder}
        partition_cols = {"period": col("period")} | (
            {} if bucket is None else {"bucket": bucket}
        )
        # Rebalancing splits large months and coalesces small ones. Sorting by key lets scans skip row
        # groups when filtering on sector or fuel.
        sorted_df = (
            conformed_df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, *spec.key[1:])
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(path)
        parts = [
            name
            for name in storage.list_names(spark, path)
            if name.startswith("period=")
        ]
        if bucket is not None:
            parts = [
                f"{month}/{name}"
                for month in parts
                for name in storage.list_names(spark, f"{path}/{month}")
            ]
        return {part.removeprefix("period="): folder for part in parts}
