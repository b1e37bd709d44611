"""Spark session utilities: shared storage, checkpointing, caching and concurrent actions."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
_SETTING_LOCK = threading.RLock()

Key = TypeVar("Key")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If `master` is omitted, spark-submit sets it."""
    builder = (
        SparkSession.builder.appName("gridmart")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # The jobs plan many short queries; these settings reduce per-query overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    The directory must be configured, except in local mode, which falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gridmart-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a unique path under the shared directory."""
    if not out_dir:
        out_dir = f"{get_shared_folder(spark)}/gridmart-{uuid.uuid4().hex}"
        log.info("no output folder was named; writing to %s", out_dir)
    return out_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def holding() -> Iterator[Materializer]:
    """Yield a function that eagerly persists DataFrames to executor disk, and unpersist them on exit.

    Unlike checkpointing, persisting preserves partitioning information, so grouping or joining on the
    same keys needs no shuffle. Partitions on a lost executor are recomputed, so each DataFrame must be
    deterministic.
    """
    persisted_dfs: list[DataFrame] = []

    def persist(df: DataFrame) -> DataFrame:
        persisted_dfs.append(df.persist(StorageLevel.DISK_ONLY))
        df.count()
        return df

    try:
        yield persist
    finally:
        for df in reversed(persisted_dfs):
            df.unpersist()


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins skip the shuffle for a side partitioned by a subset of the join keys.

    By default Spark reshuffles that side to guard against skew, so it must not have hot partition keys.
    """
    with _SETTING_LOCK:
        previous_value = spark.conf.get(_ALL_JOIN_KEYS_SETTING)
        spark.conf.set(_ALL_JOIN_KEYS_SETTING, False)
        try:
            yield
        finally:
            spark.conf.set(_ALL_JOIN_KEYS_SETTING, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results by key or raises the first failure in submission order.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}


class BackgroundActions:
    """Background runner for actions that downstream steps don't depend on, such as exports."""

    def __init__(self, spark: SparkSession, pool: ThreadPoolExecutor):
        self._spark, self._pool = spark, pool
        self._started: list[Future] = []

    def start(self, action: Callable[[], object]) -> None:
        """Submit an action without waiting for it."""
        self._started.append(
            self._pool.submit(inheritable_thread_target(self._spark)(action))
        )

    def wait(self) -> None:
        """Wait for the submitted actions in order, raising the first failure."""
        for future in self._started:
            future.result()


@contextmanager
def side_work(spark: SparkSession) -> Iterator[BackgroundActions]:
    """Yield a `BackgroundActions` runner. On exit, wait for all its actions and raise if any failed."""
    with ThreadPoolExecutor() as pool:
        background_actions = BackgroundActions(spark, pool)
        yield background_actions
        background_actions.wait()


def create_local_relation(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation from a small list of rows, so that the optimizer knows its exact size."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
