"""Write a corpus as token sequences in training order.

Documents are concatenated in id order into one token stream, which is split into fixed-length sequences.
A keyed Feistel network with cycle-walking (Black and Rogaway, 2002) assigns each sequence a slot without
a lookup table or sort. Each shard holds one range of slots at a fixed stride, so a trainer reads files
sequentially and can resume at any slot with one division and one seek.
"""

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from gridmart.llm.batches import (
    Batches,
    expand_counts,
    flatten_bytes,
    map_batches,
    mix64,
    slice_batches,
)
from gridmart.llm.corpus import keyed_texts
from gridmart.llm.files import create_file, create_output_folder, open_file
from gridmart.llm.scratch import scratch_tables, settle
from gridmart.llm.tokens import Vocabulary
from gridmart.runtime import create_local_relation

FOLDER = "training_order"
_MANIFEST = "_manifest.json"
_FEISTEL_ROUNDS = 8
_RUN_TOKENS = 2048
_FRAGMENT_SCHEMA = "slot bigint, sequence_id bigint, at int, ids binary"
_INDEX_SCHEMA = "slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens bigint, crc32 bigint"


@dataclass(frozen=True)
class ShardLayout:
    """Manifest metadata needed to locate a slot. It is written last, so it also serves as a success marker."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    pad_id: int

    @property
    def sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `indices` through the pseudorandom permutation of `range(size)` determined by `key`."""
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    subkeys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    # Cycle-walking: the network's domain size is a power of four, so reapply it to out-of-range values.
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right ^ subkey) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    vocabulary: Vocabulary,
    out_dir: str | None = None,
    key: str = "epoch-0",
    sequence_length: int = 1024,
    shard_sequences: int = 8192,
    waves: int = 3,
) -> DataFrame:
    """Write the shards to a new `training_order` subfolder of `out_dir` and return their index.

    The index has one row per sequence: `slot`, `sequence_id` (its position in the stream), `shard`,
    `byte_offset`, `n_tokens` and the `crc32` of its bytes. The stream's last sequence is padded with the end id.
    Null or empty text contributes only the end id, null ids sort first, and duplicate rows are retained.
    Empty input produces a manifest and no shards. The output does not depend on the input partitioning.

    Slots are shuffled in `waves` sequential passes, one range per pass, to reduce peak shuffle disk usage.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, out_dir, FOLDER)
    texts = keyed_texts(docs).select("doc_id", "text")
    # The last sort key lets duplicate rows spread across range partitions; their order does not affect the output.
    ordered = texts.orderBy("doc_id", xxhash64("text"), spark_partition_id())
    partitioned = ordered.select(spark_partition_id().alias("part"), "text")
    with scratch_tables(spark) as store:
        runs = store(
            map_batches(
                partitioned,
                partial(_tokenize, vocabulary),
                "part int, end bigint, ids binary",
            )
        )
        # Safe to collect: one row per partition, regardless of the token count.
        totals = dict(runs.groupBy("part").agg(F.max("end")).collect())
        starts = np.cumsum(
            [0, *(totals.get(part, 0) for part in range(max(totals, default=0) + 1))]
        )
        layout = ShardLayout(
            int(starts[-1]),
            sequence_length,
            shard_sequences,
            vocabulary.dtype.str,
            vocabulary.end_id,
        )

        indexes = [create_local_relation(spark, [], _INDEX_SCHEMA)]
        for first, end in pairwise(
            sorted({layout.shards * wave // waves for wave in range(waves + 1)})
        ):
            fragments = map_batches(
                runs,
                partial(_split_into_fragments, starts, layout, key, range(first, end)),
                _FRAGMENT_SCHEMA,
            )
            sharded = fragments.repartitionById(
                end - first, expr(f"int(slot div {shard_sequences} - {first})")
            )
            sorted_fragments = sharded.sortWithinPartitions("slot", "at")
            indexes.append(
                settle(
                    map_batches(
                        sorted_fragments,
                        partial(_write_shards, folder, layout),
                        _INDEX_SCHEMA,
                    )
                )
            )
    with create_file(f"{folder}/{_MANIFEST}") as manifest:
        manifest.write(json.dumps(asdict(layout)).encode())
    return reduce(DataFrame.unionByName, indexes)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences stored in `folder` in training order, starting at `first_slot`."""
    with open_file(f"{folder}/{_MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    if first_slot >= layout.sequences:
        return
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        with open_file(_shard_path(folder, shard)) as file:
            file.seek(
                max(first_slot - shard * layout.shard_sequences, 0) * layout.stride
            )
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _tokenize(vocabulary: Vocabulary, batches: Batches):
    """Tokenize a partition and yield short runs of tokens, each with its end offset within the partition."""
    offset = 0
    for batch in slice_batches(batches, "text"):
        ids = vocabulary.encode(batch["text"])[0].astype(vocabulary.dtype)
        bounds = np.append(np.arange(0, len(ids), _RUN_TOKENS), len(ids))
        yield pa.repeat(batch["part"][0], len(bounds) - 1), offset + bounds[
            1:
        ], _to_binary_array(ids, bounds * ids.itemsize)
        offset += len(ids)


def _split_into_fragments(
    part_starts: np.ndarray,
    layout: ShardLayout,
    key: str,
    shards: range,
    batches: Batches,
):
    """Split token runs at sequence boundaries and yield the fragments whose slots belong to `shards`."""
    length = layout.sequence_length
    for batch in slice_batches(batches, "ids", size=1 << 22):
        data, offsets = flatten_bytes(batch["ids"])
        ends = part_starts[batch["part"].to_numpy()] + batch["end"].to_numpy()
        starts = ends - np.diff(offsets) // layout.id_bytes
        run_idx, fragment_idx = expand_counts(
            (ends - 1) // length - starts // length + 1
        )
        sequence_ids = starts[run_idx] // length + fragment_idx
        fragment_starts = np.maximum(sequence_ids * length, starts[run_idx])
        fragments = _to_binary_array(
            data,
            np.append(
                offsets[run_idx]
                + (fragment_starts - starts[run_idx]) * layout.id_bytes,
                len(data),
            ),
        )
        slots = permute(sequence_ids, layout.sequences, key)
        shard_ids = slots // layout.shard_sequences
        selected = np.flatnonzero(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )
        yield slots[selected], sequence_ids[selected], fragment_starts[
            selected
        ] % length, fragments.take(selected)


def _write_shards(folder: str, layout: ShardLayout, batches: Batches):
    """Stream fragments, already sorted by slot, to their shard files and yield each shard's index."""
    pad = np.array([layout.pad_id], layout.dtype).tobytes()
    fragments = (
        row
        for batch in slice_batches(batches, "ids")
        for row in zip(*batch.to_pydict().values())
    )
    for shard, shard_fragments in groupby(
        fragments, lambda fragment: fragment[0] // layout.shard_sequences
    ):
        index = []
        with create_file(_shard_path(folder, shard)) as file:
            for (slot, sequence_id), parts in groupby(
                shard_fragments, lambda fragment: fragment[:2]
            ):
                ids = b"".join(part[3] for part in parts)
                n_tokens = len(ids) // len(pad)
                ids += pad * (layout.sequence_length - n_tokens)
                file.write(ids)
                index.append(
                    (
                        slot,
                        sequence_id,
                        shard,
                        len(index) * layout.stride,
                        n_tokens,
                        zlib.crc32(ids),
                    )
                )
        yield list(zip(*index))
