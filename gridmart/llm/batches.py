"""Arrow and NumPy helpers for the work that a task does on one batch of rows."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmart.runtime import is_local

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Working arrays are some tens of times as large as their text, and should stay near the processor's caches.
SLICE_BYTES = 1 << 19
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def map_batches(
    df: DataFrame, task: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """`mapInArrow` for a task that yields plain columns, in the order of `ddl`."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    if is_local(df.sparkSession):
        # A cluster gets the library through --py-files; local workers find it where this process did.
        environment = df.sparkSession.sparkContext.environment
        paths = [
            *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
            _IMPORT_ROOT,
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))

    def typed(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    pa.array(column, field.type)
                    for column, field in zip(columns, schema)
                ],
                schema,
            )

    typed.__name__ = getattr(task, "func", task).__name__
    return df.mapInArrow(typed, ddl)


def slice_batches(
    batches: Batches, *columns: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that the text or binary `columns` of a piece hold about `size` bytes."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        for start, end in pairwise(run_bounds(np.cumsum(lengths) // size)):
            yield batch.slice(start, end - start)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, end to end, and the offsets of its values."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column without nulls, end to end, and the offsets of its lists."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive `values` as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), pa.array(values)
    )


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys start, followed by the number of rows."""
    changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(keys[0])]])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For `counts[i]` entries of every i: that i, and the entry's place among them."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - counts_to_offsets(counts)[owner]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the constants of the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
