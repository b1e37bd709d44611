"""Truncate lineage by materializing DataFrames in the shared folder, and clean up their shuffle files."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gridmart.runtime import materialize, get_shared_folder

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each has several off-heap copies, and tasks split it into small slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def _checkpoint_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _CHECKPOINT_CONF}
    # Skip settings that already have the target value: another thread may have set them and will restore them.
    changed = [
        name for name, value in _CHECKPOINT_CONF.items() if original_conf[name] != value
    ]
    try:
        for name in changed:
            spark.conf.set(name, _CHECKPOINT_CONF[name])
        yield
    finally:
        for name in changed:
            spark.conf.set(name, original_conf[name])


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark immediately delete its shuffle files, which are no longer needed."""
    with _checkpoint_settings(df.sparkSession):
        return materialize(df.select("*"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    Unlike a checkpoint, the table is compact, supports column pruning and has accurate size statistics,
    which stops size estimates from compounding in a loop. The tables are deleted on exit, so call
    `settle` inside the block on any result that is needed afterwards.
    """
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        with _checkpoint_settings(spark):
            df.write.option("parquet.block.size", 1 << 24).parquet(
                path, compression="zstd"
            )
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
