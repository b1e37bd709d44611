"""Read and write many small text files, one per Hive-style partition directory (`<key>=<value>/...`).

On a local or mounted file system, Hadoop may spawn several processes per file it creates, while Spark
commits files sequentially and lists each directory in a separate task. This overhead far exceeds the
actual I/O, so on those file systems tasks write, list and read the files directly. Other storage
backends use Spark's text data source, which has the required connectors and credentials.
"""

import os
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gridmart.runtime import create_local_relation, shuffle_partitions
from gridmart.sources import storage
from gridmart.sources.zones import overwrite_writer

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_NAME = "part-00000.txt"
# Partition path encoding: the placeholder for null or empty values, and the characters to escape.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 22


def write_text_files(
    lines_df: DataFrame, folder: str, keys: Sequence[str], order_by: str
) -> None:
    """Overwrite a zone table with one file per partition of `keys`, containing `line` sorted by `order_by`.

    Each file is written atomically, so failed or retried tasks are safe.
    """
    spark = lines_df.sparkSession
    # Per-file overhead dominates, so fix the partition count to prevent size-based coalescing of write tasks.
    output_df = (
        lines_df.repartition(shuffle_partitions(spark), *keys)
        .sortWithinPartitions(*keys, order_by)
        .select(*keys, "line")
    )
    if root := storage.mounted_path(spark, folder):
        # The Spark writer receives no rows, but still replaces the previous table and writes the success marker.
        encoded_df = output_df.withColumn("line", col("line").cast("binary"))
        output_df = encoded_df.mapInArrow(
            partial(_write_files, root, list(keys)), output_df.schema
        )
    overwrite_writer(output_df).partitionBy(*keys).text(folder)


def read_text_files(spark: SparkSession, folder: str, keys_ddl: str) -> DataFrame:
    """Return the `content` and partition keys of every file written by `write_text_files`."""
    key_schema = StructType.fromDDL(keys_ddl)
    ddl = f"content string, {keys_ddl}"
    top_level_folders = [
        name
        for name in storage.list_names(spark, folder)
        if name.startswith(f"{key_schema.names[0]}=")
    ]
    if not top_level_folders:
        return create_local_relation(spark, [], ddl)
    root = storage.mounted_path(spark, folder)
    if not root:
        return spark.read.schema(ddl).text(folder, wholetext=True)
    # Avoid a local relation here: Spark would underestimate the data size from the few top-level paths.
    folders_df = spark.createDataFrame(
        [(f"{root}/{name}",) for name in top_level_folders], "folder string"
    )
    for key in key_schema.names[1:]:
        subfolders_df = folders_df.mapInArrow(
            partial(_list_folders, key), "folder string"
        )
        folders_df = subfolders_df.repartition(shuffle_partitions(spark), "folder")
    files_df = folders_df.mapInArrow(
        partial(_read_files, len(key_schema)), "content binary, keys array<string>"
    )
    key_columns = (
        col("keys")[index].cast(field.dataType).alias(field.name)
        for index, field in enumerate(key_schema)
    )
    return files_df.select(col("content").cast("string"), *key_columns)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _format_partition_folder(key: str, value: object) -> str:
    escaped = (
        _NULL_PARTITION_VALUE
        if value in (None, "")
        else _RESERVED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    )
    return f"{key}={escaped}"


def _parse_partition_value(name: str) -> str | None:
    escaped = name.partition("=")[2]
    return None if escaped == _NULL_PARTITION_VALUE else unquote(escaped)


def _write_files(
    root: str, keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_values, rows in groupby(_iter_rows(batches), lambda row: row[:-1]):
        folder = Path(root, *map(_format_partition_folder, keys, partition_values))
        folder.mkdir(parents=True, exist_ok=True)
        temp_path = folder / f".{uuid.uuid4().hex}.pending"
        with temp_path.open("wb") as file:
            file.writelines((row[-1] or b"") + b"\n" for row in rows)
        temp_path.replace(folder / _FILE_NAME)
    yield from ()


def _list_folders(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (folder,) in _iter_rows(batches):
        with os.scandir(folder) as entries:
            paths = (
                entry.path for entry in entries if entry.name.startswith(f"{key}=")
            )
            while batch_paths := list(islice(paths, _NAMES_PER_BATCH)):
                yield pa.RecordBatch.from_pydict({"folder": batch_paths})


def _read_files(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"content": pa.binary(), "keys": pa.list_(pa.string())})
    buffered_rows, buffered_bytes = [], 0
    for (folder,) in _iter_rows(batches):
        content = Path(folder, _FILE_NAME).read_bytes()
        buffered_rows.append(
            {
                "content": content,
                "keys": list(map(_parse_partition_value, Path(folder).parts[-depth:])),
            }
        )
        buffered_bytes += len(content)
        if buffered_bytes >= _BYTES_PER_BATCH or len(buffered_rows) >= _NAMES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
