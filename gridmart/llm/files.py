"""Direct file I/O from tasks, for binary formats that have no Spark source or sink.

Uses Arrow's file systems, which support local and mounted folders, HDFS and the common object stores.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from gridmart.runtime import resolve_output_folder
from gridmart.sources import storage

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.S
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if uri := _URI.fullmatch(path):
        path = f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['host'] or ''}{quote(uri['path'])}"
    return FileSystem.from_uri(path)


def create_output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Create a subfolder of `out_dir` and return its qualified URI. Raises `FileExistsError` if it is not empty."""
    folder = f"{resolve_output_folder(spark, out_dir)}/{name}"
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; choose another output folder")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `file` and `n_bytes` for each file in a folder or matching a glob, without opening any of them."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .toDF("file", "n_bytes")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried tasks never expose partial output.

    Data goes to a unique hidden temporary file, which Spark's file listing skips, and is renamed on success.
    """
    file_system, location = _resolve_filesystem(path)
    folder, _, name = location.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.pending"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, location)
