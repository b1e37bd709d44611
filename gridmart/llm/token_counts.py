"""Count the tokens of every document in flat token files that have no index.

Files are split into blocks that are scanned independently for the end-of-document id, so even a single
large file is processed in parallel. A prefix sum over the per-block counts then gives each block the
number of preceding documents and the end offset of the last one, which may be in any earlier block.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from gridmart.llm.batches import Batches, list_column, map_batches
from gridmart.llm.files import list_files, open_file
from gridmart.llm.scratch import settle
from gridmart.operators.ordering import RangePartitionedTable
from gridmart.runtime import shuffle_partitions

_BLOCKS_PER_TASK = 128
_BLOCK_SCHEMA = "file string, block bigint, documents bigint, ends array<bigint>, unterminated_end bigint"


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str | np.dtype = "<u2",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return one row per document: `file`, `ordinal` (0-based), `start` (in tokens), `n_tokens` and `terminated`.

    `n_tokens` excludes the end id, so two consecutive end ids delimit an empty document. Tokens after a
    file's last end id form a document with `terminated` set to false; documents never span files. An empty
    file has no documents, and trailing bytes that do not form a complete id are ignored.
    """
    dtype = np.dtype(dtype)
    files = list_files(spark, path).select(
        "file", expr(f"n_bytes div {dtype.itemsize}").alias("file_tokens")
    )
    files = files.where(col("file_tokens") > 0).withColumn(
        "last", expr(f"(file_tokens - 1) div {block_tokens}")
    )
    block_count = files.agg(F.sum(col("last") + 1)).first()[0] or 0
    blocks = files.select(
        "file", "file_tokens", explode(sequence(lit(0), "last")).alias("block")
    )
    blocks = blocks.repartition(
        max(shuffle_partitions(spark), block_count // _BLOCKS_PER_TASK), "file", "block"
    )
    doc_ends = settle(
        map_batches(
            blocks,
            partial(_find_document_ends, end_id, dtype, block_tokens),
            _BLOCK_SCHEMA,
        )
    )

    with_totals = settle(
        RangePartitionedTable(doc_ends, ["file"], "block").running_totals(["documents"])
    )
    prev_blocks = with_totals.select(
        "file",
        (col("documents_before") + col("documents")).alias("documents_before"),
        element_at("ends", -1).alias("earlier_end"),
    )
    prev_ends = F.slice(
        array_prepend("ends", coalesce("earlier_end", lit(-1))), 1, size("ends")
    )
    bounds = posexplode(
        arrays_zip(prev_ends.alias("after"), col("ends").alias("end"))
    ).alias("place", "span")
    documents = with_totals.join(
        prev_blocks, ["file", "documents_before"], "left"
    ).select("file", "documents_before", "unterminated_end", bounds)
    return documents.select(
        "file",
        (col("documents_before") + col("place")).alias("ordinal"),
        (col("span.after") + 1).alias("start"),
        (col("span.end") - col("span.after") - 1).alias("n_tokens"),
        (~col("span.end").eqNullSafe(col("unterminated_end"))).alias("terminated"),
    )


def _find_document_ends(
    end_id: int, dtype: np.dtype, block_tokens: int, batches: Batches
):
    """Yield the document end offsets in each block, skipping blocks that have none."""
    for batch in batches:
        for path, file_tokens, block in zip(*batch.to_pydict().values()):
            start = block * block_tokens
            count = min(block_tokens, file_tokens - start)
            with open_file(path) as file:
                ids = np.frombuffer(
                    file.read_at(count * dtype.itemsize, start * dtype.itemsize),
                    dtype,
                    count,
                )
            ends = start + np.flatnonzero(ids == end_id)
            is_unterminated = start + count == file_tokens and ids[-1] != end_id
            if is_unterminated:
                ends = np.append(ends, file_tokens)
            if len(ends):
                unterminated_end = file_tokens if is_unterminated else None
                yield [path], [block], [len(ends)], list_column(ends, [len(ends)]), [
                    unterminated_end
                ]
