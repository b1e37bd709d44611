"""Bin-pack documents into fixed-length sequences with a grouping genetic algorithm (Falkenauer, 1996).

Pieces that fill a sequence need no packing. The rest are sorted by length and assigned round-robin
to pools of bounded size, so each pool has the corpus's length distribution and packing it separately
wastes at most about one sequence. Each pool is packed on several islands. An epoch is one Spark stage
in which islands evolve independently; the following shuffle migrates each island's elite to the next.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from gridmart.llm.batches import (
    Batches,
    expand_counts,
    list_column,
    map_batches,
    counts_to_offsets,
    slice_batches,
)
from gridmart.llm.corpus import keyed_texts
from gridmart.llm.scratch import settle
from gridmart.llm.tokens import Vocabulary
from gridmart.operators.ordering import number_rows
from gridmart.runtime import shuffle_partitions

_ISLAND_SCHEMA = (
    "pool bigint, island int, lengths array<int>, packing array<int>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. `generations` is per epoch, and each generation produces one child per island."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    generations: int = 40
    seed: int = 0


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize documents and split them into pieces of `capacity` tokens. Only the first piece may be shorter.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (32-bit little-endian). Null or empty text
    yields one piece containing the end token id. Each row is chunked independently, including duplicates.
    """

    def chunk_batches(batches: Batches):
        for batch in slice_batches(batches, "text"):
            ids, counts = vocabulary.encode(batch["text"])
            row, piece = expand_counts(-(-counts // capacity))
            first_lengths = ((counts - 1) % capacity + 1)[row]
            lengths = np.where(piece == 0, first_lengths, capacity)
            buffers = [
                None,
                pa.py_buffer(4 * counts_to_offsets(lengths)),
                pa.py_buffer(ids.astype("<u4", copy=False)),
            ]
            blobs = pa.Array.from_buffers(pa.large_binary(), len(row), buffers)
            yield batch["doc_id"].take(
                row
            ), piece, first_lengths + piece * capacity - lengths, lengths, blobs

    texts = keyed_texts(docs).select("doc_id", "text")
    return map_batches(
        texts,
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id`, a `piece` and a `length` from 1 to `capacity`.

    No pool uses more sequences than best-fit decreasing would. The result is deterministic regardless of
    input partitioning. Other columns pass through, but existing `sequence_id` and `offset` columns are
    replaced. Ties in length are broken by id (nulls first), and empty input produces an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = settle(pieces.select("length", struct("*").alias("row")))
    is_valid = coalesce(col("length").between(1, capacity), lit(False))
    n_invalid, n_short = rows.agg(
        count_if(~is_valid), count_if(col("length") < capacity)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    numbered = number_rows(
        rows, ["length", "row.doc_id", "row.piece"], "number", start=0
    )
    full_pieces = numbered.where(col("number") >= n_short)
    packed = full_pieces.select(
        "row", col("number").alias("sequence_id"), lit(0).cast("bigint").alias("offset")
    )
    if n_short:
        short_pieces = numbered.where(col("number") < n_short)
        assignments = _place_pieces(
            short_pieces, -(-n_short // evolution.pool_pieces), capacity, evolution
        )
        packed = packed.unionByName(
            short_pieces.select("number", "row")
            .join(assignments, "number")
            .drop("number")
        )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `length`, `ids`, `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _place_pieces(
    pieces: DataFrame, n_pools: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Compute `sequence_id` and `offset` for pieces numbered from 0 in length order."""
    lengths = sort_array(collect_list(col("length").cast("int"))).alias("lengths")
    packings = (
        pieces.groupBy((col("number") % n_pools).alias("pool"))
        .agg(lengths)
        .withColumn("island", explode(sequence(lit(0), lit(evolution.islands - 1))))
        .withColumn("packing", lit(None).cast("array<int>"))
    )
    # Islands are small but CPU-intensive, so adaptive query execution must not coalesce their partitions.
    n_partitions = min(
        n_pools * evolution.islands, shuffle_partitions(pieces.sparkSession)
    )
    for epoch in range(evolution.epochs):
        islands = (
            packings.repartition(n_partitions, "pool", "island")
            .groupBy("pool", "island")
            .agg(
                first("lengths").alias("lengths"),
                sort_array(collect_list("packing")).alias("population"),
            )
        )
        packings = map_batches(
            islands, partial(_run_epoch, epoch, capacity, evolution), _ISLAND_SCHEMA
        )
    best = packings.groupBy("pool").agg(
        F.min(struct("cost", "packing", "lengths")).alias("best")
    )
    members = best.select(
        "pool",
        posexplode(arrays_zip("best.packing", "best.lengths")).alias("rank", "member"),
    )
    members = members.select(
        "pool",
        (col("rank").cast("bigint") * n_pools + col("pool")).alias("number"),
        "member.*",
    )
    sequence_window = Window.partitionBy("pool", "packing").orderBy("number")
    return members.select(
        "number",
        first("number").over(sequence_window).alias("sequence_id"),
        (F.sum("lengths").over(sequence_window) - col("lengths")).alias("offset"),
    )


def _run_epoch(epoch: int, capacity: int, evolution: EvolutionConfig, batches: Batches):
    """Evolve each island, keeping its survivors and migrating a copy of its best packing to the next island."""
    for batch in batches:
        for pool, island_id, lengths, packings in zip(*batch.columns):
            pool = pool.as_py()
            island_id = island_id.as_py()
            lengths = lengths.values.to_numpy()
            island = Island(
                lengths,
                capacity,
                np.random.default_rng([evolution.seed, pool, island_id, epoch]),
            )
            population = list(
                packings.values.flatten().to_numpy().reshape(-1, len(lengths))
            )
            survivors = island.evolve(
                population or island.found(evolution.population), evolution
            )
            output_packings = [*survivors, survivors[0]]
            counts = np.full(len(output_packings), len(lengths))
            yield (
                [pool] * len(output_packings),
                [island_id] * len(survivors) + [(island_id + 1) % evolution.islands],
                list_column(np.tile(lengths, len(output_packings)), counts),
                list_column(np.concatenate(output_packings), counts),
                [island.cost(packing) for packing in output_packings],
            )


class Island:
    """Genetic search over one pool. A packing maps each piece to a bin id, numbered consecutively from 0."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each bin."""
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which rewards a mix of full and nearly empty bins."""
        fills = self.fills(packing)
        return len(fills) - int((fills**2).sum()) / (len(fills) * self.capacity**2)

    def found(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then best-fit with increasingly noisy sort orders."""
        empty_packing = np.full(len(self.lengths), -1)
        return [
            self.best_fit(empty_packing, disorder=0.15 * i)
            for i in range(population_size)
        ]

    def evolve(
        self, population: list[np.ndarray], evolution: EvolutionConfig
    ) -> list[np.ndarray]:
        """Run one epoch and return the population, best first. A child replaces its receiver parent unless it costs more."""
        population = sorted(population, key=self.cost)[: evolution.population]
        costs = [self.cost(packing) for packing in population]
        for _ in range(evolution.generations):
            if min(costs) < self.fewest_bins:
                break
            donor, *candidates = self.random.integers(len(population), size=3)
            receiver = min(candidates, key=costs.__getitem__)
            child = self.cross(population[donor], population[receiver])
            if (cost := self.cost(child)) <= costs[receiver]:
                population[receiver], costs[receiver] = child, cost
        return sorted(population, key=self.cost)

    def cross(self, donor: np.ndarray, receiver: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some well-filled donor bins and remove the receiver bins that held their pieces.

        As the mutation step, a few of the receiver's emptiest bins are also removed. Displaced pieces
        are swapped with shorter ones where that fills a bin better, and the rest are reinserted by best fit.
        """
        is_injected = np.isin(donor, self._some_highest(self.fills(donor)))
        removed_bins = np.union1d(
            receiver[is_injected], self._some_highest(-self.fills(receiver))
        )
        child = np.where(np.isin(receiver, removed_bins), -1, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        self._trade_up(child)
        return self.best_fit(child, disorder=self.random.choice([0.0, 0.3]))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each unassigned piece (-1), longest first, with the assigned piece that gives the largest fill gain."""
        assigned = np.flatnonzero(packing >= 0)
        unassigned = np.flatnonzero(packing < 0)
        free_space = self.capacity - np.bincount(
            packing[assigned], self.lengths[assigned]
        ).astype(np.int64)
        candidates = assigned[free_space[packing[assigned]] > 0]
        bins = packing[candidates]
        candidate_lengths = self.lengths[candidates]
        for piece in (
            unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]
            if len(candidates)
            else ()
        ):
            gains = self.lengths[piece] - candidate_lengths
            gains[gains > free_space[bins]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                free_space[bins[best]] -= gains[best]
                packing[piece], packing[candidates[best]] = bins[best], -1
                candidates[best], candidate_lengths[best] = piece, self.lengths[piece]

    def _some_highest(self, scores: np.ndarray) -> np.ndarray:
        top_quartile = np.argsort(self.random.random(len(scores)) - scores)[
            : len(scores) // 4 + 1
        ]
        return self.random.choice(top_quartile, self.random.integers(1, 9))

    def best_fit(self, partial_packing: np.ndarray, disorder: float) -> np.ndarray:
        """Place unassigned pieces (-1) by best-fit decreasing, with `disorder` adding noise to the sort order."""
        is_assigned = partial_packing >= 0
        packing = np.full(len(is_assigned), -1, np.int32)
        packing[is_assigned] = np.unique(
            partial_packing[is_assigned], return_inverse=True
        )[1]
        free_space = self.capacity - np.bincount(
            packing[is_assigned], self.lengths[is_assigned]
        ).astype(np.int64)
        pending = np.flatnonzero(~is_assigned)
        pending = pending[
            np.argsort(
                -self.lengths[pending]
                * self.random.lognormal(0, disorder, len(pending)),
                kind="stable",
            )
        ]

        # Bit r of `space_mask` is set while some bin has free space for exactly r tokens.
        bins_by_space = {}
        space_mask = 0
        bin_count = len(free_space)
        assignments = []
        usable_bins = np.flatnonzero(
            free_space >= self.lengths[pending].min(initial=self.capacity)
        )
        for bin_id, space in zip(
            usable_bins.tolist(), free_space[usable_bins].tolist()
        ):
            bins_by_space.setdefault(space, []).append(bin_id)
            space_mask |= 1 << space
        for length in self.lengths[pending].tolist():
            if fit_mask := space_mask >> length:
                space = length + (fit_mask & -fit_mask).bit_length() - 1
                bin_id = bins_by_space[space].pop()
                if not bins_by_space[space]:
                    space_mask ^= 1 << space
            else:
                space = self.capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            bins_by_space.setdefault(space - length, []).append(bin_id)
            space_mask |= 1 << (space - length)
            assignments.append(bin_id)
        packing[pending] = assignments
        return packing
