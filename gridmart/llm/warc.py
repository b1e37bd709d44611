"""Read and write WARC files (ISO 28500) as rows of a raw `header` and a binary `block`."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
)

from gridmart.llm.batches import Batches, map_batches, slice_batches
from gridmart.llm.files import create_file, list_files, open_file
from gridmart.llm.scratch import settle

VERSION = "WARC/1.1"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length[ \t]*:\s*(\d{1,18})[ \t]*\r?$", re.I | re.M
)
_READ_BYTES = 1 << 20
_RECORD_SCHEMA = (
    "file string, ordinal bigint, header string, block binary, error string"
)


def record_header(block: Column, fields: dict[str, Column]) -> Column:
    """Build the record header for `block`, omitting null fields and replacing line breaks in values with spaces."""
    fields = {**fields, "Content-Length": octet_length(block).cast("string")}
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value, "[\r\n]", " "))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(VERSION), *lines)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as rows of `file`, `ordinal` (0-based), `header`, `block` and `error`.

    Each file is streamed by one task, one record at a time. Corrupt input produces a row with an `error` and
    null `header` and `block`. After stray bytes or a header without a length, reading resumes at the next
    record. After a truncated record or a corrupt gzip stream, the rest of the file is skipped.
    """
    return map_batches(list_files(spark, path), _read_files, _RECORD_SCHEMA)


def write_warc(
    records: DataFrame, folder: str, suffix: str = "warc", level: int = 6
) -> DataFrame:
    """Write each partition to a file in `folder`, and return `file` and `records` for each.

    Each record is a separate gzip member, allowing random access by offset. `level` 0 writes uncompressed files.
    """
    valid_records = records.where(isnotnull("header")).select(
        col("header").cast("binary").alias("header"),
        coalesce("block", lit(b"")).alias("block"),
    )
    return settle(
        map_batches(
            valid_records,
            partial(_write_file, folder, suffix, level),
            "file string, records bigint",
        )
    )


def _write_file(folder: str, suffix: str, level: int, batches: Batches):
    slices = slice_batches(batches, "block")
    if (first := next(slices, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}.{suffix}{'.gz' if level else ''}"
    count = 0
    with create_file(path) as file:
        for batch in chain([first], slices):
            records = [
                b"%b\r\n\r\n%b\r\n\r\n" % record
                for record in zip(*batch.to_pydict().values())
            ]
            file.write(
                b"".join(
                    gzip.compress(record, level, mtime=0) if level else record
                    for record in records
                )
            )
            count += len(records)
    yield [path], [count]


def _read_files(batches: Batches):
    for path in (path for batch in batches for path in batch["file"].to_pylist()):
        rows, buffered_size = [], 0
        with open_file(path) as file:
            stream = io.BufferedReader(file, _READ_BYTES)
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream)
            for ordinal, (header, block, error) in enumerate(_iter_records(stream)):
                rows.append((path, ordinal, header, block, error))
                buffered_size += len(header or error) + len(block or b"")
                if buffered_size >= _READ_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_size = [], 0
        if rows:
            yield list(zip(*rows))


def _iter_records(
    stream: BinaryIO,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    lines = iter(partial(stream.readline, _READ_BYTES), b"")
    is_resyncing = False
    try:
        for line in lines:
            if not _VERSION_LINE.fullmatch(line):
                if line.strip() and not is_resyncing:
                    is_resyncing = True
                    yield None, None, "stray bytes between records"
                continue
            header = bytearray(line)
            while (line := next(lines, b"")).strip(b"\r\n"):
                header += line
            length_match = _CONTENT_LENGTH.search(header)
            if is_resyncing := not length_match:
                yield None, None, "header without a length"
                continue
            yield header.rstrip(b"\r\n").decode(errors="replace"), _read_exactly(
                stream, int(length_match[1])
            ), None
    except EOFError:
        yield None, None, "file is cut off"
    except (gzip.BadGzipFile, zlib.error):
        yield None, None, "broken compressed stream"


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes in chunks, so that a corrupt length cannot cause a large upfront allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_BYTES))):
            raise EOFError
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
