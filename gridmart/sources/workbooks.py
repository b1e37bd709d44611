"""Read cell text from many `.xlsx` workbooks, one Arrow batch of files at a time.

Python only extracts a sheet into rows of strings. Header detection, row and column selection, and
type casting are left to Spark.
"""

import io
import lzma
import posixpath
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row number of the file-level metadata row, emitted for every file, even unreadable ones.
FILE_ROW = 0

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "indicator": pa.string(),
        "sheet": pa.string(),
        "problem": pa.string(),
        "pieces": pa.int32(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)
_CELLS_PER_CHUNK = 25_000
_ROWS_PER_BATCH = 10_000
_MAX_ROW_NUMBER = 2**31 - 1
# Errors raised when decoding a corrupt file. The bytes are in memory, so even OSError indicates corruption.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _local_tag_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream elements matching `tag` from an XML part, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix) or element.tag == tag:
                yield element
                element.clear()


def _rich_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    text_nodes = (child for child in item if _local_tag_name(child) in ("t", "r"))
    return "".join(
        _rich_text(node) if _local_tag_name(node) == "r" else (node.text or "")
        for node in text_nodes
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        tag = _local_tag_name(child)
        if tag == "is":
            return _rich_text(child)
        if tag == "v" and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _column_index(address: str) -> int:
    """Return the zero-based column index of a cell address, e.g. 0 for `A1` and 26 for `AA7`."""
    letters = address.rstrip("0123456789")
    if not (1 <= len(letters) <= 3 and letters.isascii() and letters.isalpha()):
        raise ValueError(f"bad cell address {address!r}")
    index = 0
    for letter in letters.upper():
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _row_texts(row: ElementTree.Element, shared_strings: list[str]) -> list[str | None]:
    text_by_column, column_index = {}, -1
    for cell in row:
        address = cell.get("r")
        column_index = _column_index(address) if address else column_index + 1
        if text := _cell_text(cell, shared_strings):
            text_by_column[column_index] = text
    return [
        text_by_column.get(index)
        for index in range(max(text_by_column, default=-1) + 1)
    ]


def read_sheet(
    content: bytes, preferred_sheet: str | None
) -> tuple[str, dict[int, list[str | None]]]:
    """Read `preferred_sheet`, or the first sheet if absent. Return its name and non-blank rows by row number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts, shared_strings = {}, []
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = parts[rel.attrib["Id"]] = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared_strings = [
                    _rich_text(item) for item in _iter_elements(archive, part, "si")
                ]
        sheet_rel_ids = {
            sheet.attrib["name"]: [
                value for key, value in sheet.items() if key.endswith("}id")
            ][0]
            for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        }
        sheet_name = (
            preferred_sheet
            if preferred_sheet in sheet_rel_ids
            else list(sheet_rel_ids)[0]
        )
        rows, row_number = {}, 0
        for row in _iter_elements(archive, parts[sheet_rel_ids[sheet_name]], "row"):
            row_number = int(row.get("r", row_number + 1))
            if not FILE_ROW < row_number <= _MAX_ROW_NUMBER:
                raise ValueError(f"bad row number {row_number}")
            if cells := _row_texts(row, shared_strings):
                rows[row_number] = cells
    return sheet_name, rows


def _iter_workbook_rows(
    content: bytes | None, preferred_sheet: str | None
) -> Iterator[dict]:
    try:
        sheet_name, rows = read_sheet(content or b"", preferred_sheet)
    except _CORRUPT_FILE_ERRORS as error:
        yield {"sheet_row": FILE_ROW, "problem": f"{type(error).__name__}: {error}"}
        return
    yield {"sheet_row": FILE_ROW, "sheet": sheet_name}
    num_chunks = sum(map(len, rows.values())) // _CELLS_PER_CHUNK + 1
    for row_number, cells in rows.items():
        yield {"sheet_row": row_number, "cells": cells, "pieces": num_chunks}


def read_sheet_rows(
    files_df: DataFrame, preferred_sheet: str | None = None
) -> DataFrame:
    """Read the non-blank rows of one sheet per workbook as grid rows numbered by `sheet_row`. Blank cells are null.

    Each file also yields a metadata row numbered `FILE_ROW` with its `sheet` name, or the parse error
    in `problem`. An unreadable file yields no other rows and does not fail the job.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"file_id": file_id.as_py(), "indicator": indicator.as_py(), **row}
            for batch in batches
            for file_id, indicator, content in zip(*batch.columns)
            for row in _iter_workbook_rows(content.as_py(), preferred_sheet)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SHEET_ROW_SCHEMA)

    # Parsing costs far more than shuffling the compressed bytes, so rebalance the files first.
    rebalanced_df = files_df.select("file_id", "indicator", "content").hint(
        "rebalance", "file_id"
    )
    return rebalanced_df.mapInArrow(
        parse_workbooks, from_arrow_schema(_SHEET_ROW_SCHEMA)
    )
