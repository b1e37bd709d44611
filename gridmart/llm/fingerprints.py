"""Fingerprint texts with invertible Bloom lookup tables (IBLTs) of their paragraphs (Eppstein et al., 2011).

Each paragraph digest is added to one cell in each of three subtables. Subtracting one version's table
from another's cancels the shared paragraphs, regardless of text length. A pure cell, one left with a
single digest, can be decoded, and removing that digest from its other cells exposes more pure cells. This
peeling recovers exactly the paragraphs that differ. If decoding fails, it is retried with larger tables.

A paragraph is a non-blank line with surrounding whitespace stripped. Paragraph order is ignored,
but occurrence counts matter. Null text is treated as empty. No shuffle is required.
"""

import base64
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unbase64
from xxhash import xxh3_64_intdigest

from gridmart.llm.batches import (
    Batches,
    list_column,
    map_batches,
    mix64,
    run_bounds,
    slice_batches,
)
from gridmart.llm.corpus import sanitize_utf8

ROWS = 3
FINGERPRINT_WIDTH = 8
_GROWTH_FACTOR = 4
_COUNT_BITS = np.uint64(32)
_DIFFERENCE_SCHEMA = (
    "struct<likeness: double, removed: array<bigint>, added: array<bigint>, cells: int>"
)

# Parallel arrays of table indices and digests.
Entries = tuple[np.ndarray, np.ndarray]


def paragraph_digests(text: bytes) -> list[int]:
    """Return a 64-bit digest per paragraph, in order. Duplicates get distinct digests so they can be peeled."""
    counts, digests = {}, []
    for paragraph in filter(None, map(bytes.strip, text.splitlines())):
        digest = xxh3_64_intdigest(paragraph)
        prior_count = counts.get(digest, 0)
        counts[digest] = prior_count + 1
        digests.append(
            xxh3_64_intdigest(paragraph, prior_count) if prior_count else digest
        )
    return digests


def compare_versions(
    df: DataFrame,
    base_col: str,
    other_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fingerprint the given text columns and diff each of `other_cols` against `base_col`.

    Returns three structs per input row. `row` holds the `keep` columns. `fingerprints` holds one string per
    text column, determined only by the text. `differences`, omitted if `other_cols` is empty, holds each
    column's `likeness` (Jaccard similarity of paragraphs, 1 for two empty texts), the sorted `removed` and
    `added` digests, and the number of `cells` needed to decode them. Null text is treated as empty,
    duplicate rows produce duplicate results, and an empty input produces an empty result.
    """
    names = [base_col, *other_cols]
    text_cols = [
        sanitize_utf8(name).cast("binary").alias(f"text_{i}")
        for i, name in enumerate(names)
    ]
    input_df = df.select(
        struct(*(keep or [lit(True).alias("present")])).alias("row"), *text_cols
    )

    def compare_batches(batches: Batches):
        for batch in slice_batches(batches, *(f"text_{i}" for i in range(len(names)))):
            entries = [_build_entries(column) for column in batch.columns[1:]]
            tables = [
                _build_tables(col_entries, batch.num_rows, FINGERPRINT_WIDTH)
                for col_entries in entries
            ]
            encoded = [
                pa.array(
                    [base64.b64encode(table.tobytes()) for table in col_tables],
                    pa.string(),
                )
                for col_tables in tables
            ]
            diffs = [
                _reconcile(tables[0], table, (entries[0], col_entries))
                for table, col_entries in zip(tables[1:], entries[1:])
            ]
            yield batch["row"], pa.StructArray.from_arrays(
                encoded, names
            ), pa.StructArray.from_arrays(diffs, other_cols)

    def build_struct_ddl(fields: Sequence[str], data_type: str) -> str:
        return (
            "struct<" + ", ".join(f"`{field}`: {data_type}" for field in fields) + ">"
        )

    ddl = f"{input_df.select('row').schema.toNullable().toDDL()}, fingerprints {build_struct_ddl(names, 'string')}"
    return map_batches(
        input_df,
        compare_batches,
        ddl
        + (
            f", differences {build_struct_ddl(other_cols, _DIFFERENCE_SCHEMA)}"
            if other_cols
            else ""
        ),
    )


def compare_fingerprints(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Return `doc_id` and the `difference` between two stored fingerprint columns, without reading the texts.

    `difference` is null when more than about a dozen paragraphs differ; use `compare_versions` for
    those rows. A null fingerprint is treated as the fingerprint of an empty text.
    """
    empty_table = lit(bytes(ROWS * FINGERPRINT_WIDTH * 16))
    table_cols = [
        coalesce(unbase64(name), empty_table).alias(alias)
        for name, alias in ((old_col, "old"), (new_col, "new"))
    ]

    def compare_batches(batches: Batches):
        for batch in batches:
            cell_arrays = [
                np.frombuffer(b"".join(batch[name].to_pylist()), "<u8")
                for name in ("old", "new")
            ]
            yield batch["doc_id"], _reconcile(
                *(cells.reshape(batch.num_rows, -1, 2) for cells in cell_arrays),
                entries=None,
            )

    fingerprints_df = df.select(
        col("doc_id").cast("bigint").alias("doc_id"), *table_cols
    )
    return map_batches(
        fingerprints_df,
        compare_batches,
        f"doc_id bigint, difference {_DIFFERENCE_SCHEMA}",
    )


def _build_entries(texts: pa.Array) -> Entries:
    digests = [paragraph_digests(text) for text in texts.to_pylist()]
    table_ids = np.repeat(np.arange(len(digests)), list(map(len, digests)))
    return table_ids, np.array(
        [digest for text_digests in digests for digest in text_digests], np.uint64
    )


def _checksum_tags(digests: np.ndarray) -> np.ndarray:
    """Return a tag per digest, with a checksum in the high 32 bits and a count of one in the low 32 bits."""
    return (mix64(digests) << _COUNT_BITS) + np.uint64(1)


def _build_tables(entries: Entries, num_tables: int, width: int) -> np.ndarray:
    """Build `num_tables` IBLTs of `ROWS * width` cells, each holding a digest sum and a tag sum."""
    table_ids, digests = entries
    tables = np.zeros((num_tables, ROWS * width, 2), "<u8")
    flat = tables.reshape(-1)
    tags = _checksum_tags(digests)
    for hash_idx in range(ROWS):
        buckets = (
            mix64(digests + np.uint64(width + hash_idx + 1)) % np.uint64(width)
        ).view(np.int64)
        offsets = 2 * ((table_ids * ROWS + hash_idx) * width + buckets)
        np.add.at(flat, offsets, digests)
        np.add.at(flat, offsets + 1, tags)
    return tables


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Peel difference tables in place. Returns a mask of fully decoded tables and their (table, digest, sign) rows."""
    decoded = [np.empty((0, 3), np.int64)]
    active = np.arange(len(tables))
    for _ in range(tables.shape[1]):
        peeled = []
        for sign in (1, -1):
            cells = tables[active] if sign > 0 else -tables[active]
            table_ids, cell_ids = np.nonzero(
                cells[..., 1] == _checksum_tags(cells[..., 0])
            )
            digests = cells[table_ids, cell_ids, 0]
            # Deduplicate, since the same digest can appear in several pure cells.
            order = np.lexsort((digests, table_ids))
            unique_idx = (
                order[run_bounds(table_ids[order], digests[order])[:-1]]
                if len(order)
                else order
            )
            delta = _build_tables(
                (table_ids[unique_idx], digests[unique_idx]),
                len(active),
                tables.shape[1] // ROWS,
            )
            tables[active] -= delta if sign > 0 else -delta
            signs = np.full(len(unique_idx), sign)
            peeled.append(
                np.column_stack(
                    [
                        active[table_ids[unique_idx]],
                        digests[unique_idx].view(np.int64),
                        signs,
                    ]
                )
            )
        decoded += peeled
        active = np.union1d(peeled[0][:, 0], peeled[1][:, 0])
        if not len(active):
            break
    is_empty = ~tables.any((1, 2))
    decoded = np.concatenate(decoded)
    return is_empty, decoded[is_empty[decoded[:, 0]]]


def _reconcile(
    old: np.ndarray, new: np.ndarray, entries: tuple[Entries, Entries] | None
) -> pa.StructArray:
    """Decode the differences between two arrays of IBLTs. If `entries` is given, retry failures with larger tables."""
    num_tables = len(old)
    cell_counts, pending, decoded, difference = (
        np.zeros(num_tables, np.int32),
        np.arange(num_tables),
        [],
        old - new,
    )
    while True:
        is_peeled, digests = _peel(difference)
        digests[:, 0] = pending[digests[:, 0]]
        decoded.append(digests)
        cell_counts[pending[is_peeled]] = difference.shape[1]
        pending = pending[~is_peeled]
        if entries is None or not len(pending):
            break
        width = _GROWTH_FACTOR * difference.shape[1] // ROWS
        resized = [
            _build_tables(_select_entries(col_entries, pending), len(pending), width)
            for col_entries in entries
        ]
        difference = resized[0] - resized[1]

    decoded = np.concatenate(decoded)
    table_ids, digests, signs = decoded[np.lexsort((decoded[:, 1], decoded[:, 0]))].T
    num_removed, num_added = (
        np.bincount(table_ids[signs == sign], minlength=num_tables) for sign in (1, -1)
    )
    num_paragraphs = (
        old[:, :FINGERPRINT_WIDTH, 1].sum(1).astype(np.uint32).astype(np.int64)
    )
    similarity = np.where(
        num_paragraphs + num_added > 0,
        (num_paragraphs - num_removed) / np.maximum(num_paragraphs + num_added, 1),
        1.0,
    )
    fields = [
        similarity,
        list_column(digests[signs > 0], num_removed),
        list_column(digests[signs < 0], num_added),
        cell_counts,
    ]
    return pa.StructArray.from_arrays(
        fields,
        ["likeness", "removed", "added", "cells"],
        mask=pa.array(cell_counts == 0),
    )


def _select_entries(entries: Entries, selected_ids: np.ndarray) -> Entries:
    """Return the entries of the selected tables, reindexed by position in `selected_ids`."""
    table_ids, digests = entries
    is_selected = np.isin(table_ids, selected_ids)
    return selected_ids.searchsorted(table_ids[is_selected]), digests[is_selected]
