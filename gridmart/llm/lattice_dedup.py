"""Find near-duplicate embeddings with E8 lattice locality-sensitive hashing (Jégou et al., 2008).

Each hash table randomly projects a unit vector onto a few 8-dimensional blocks and decodes each
block to its nearest lattice point. These points identify the vector's home cell. The vector also
probes the neighbouring cells with the closest boundaries. Two vectors are a candidate pair when
one hashes to or probes the other's home cell. Candidates are verified by exact cosine similarity.

The number of blocks grows with the largest group to keep cells small. The number of tables is chosen
to reach the target recall for pairs exactly at the threshold. More similar pairs have higher recall.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from gridmart.llm import links
from gridmart.llm.batches import Batches, flatten_lists, list_column, map_batches, mix64
from gridmart.llm.corpus import compute_digest
from gridmart.llm.scratch import scratch_tables, settle

# The 240 shortest vectors of the lattice, which are the offsets from a cell to its adjacent cells.
NEIGHBOURS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if sum(map(abs, offset)) == 2]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)
# Projections are scaled so that a pair at the threshold differs by this standard deviation per coordinate.
_THRESHOLD_DEVIATION = 0.11
_CELL_VECTORS = 64
_TRIAL_PAIRS = 4000
_CHUNK_VECTORS = 256


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Decode the last axis (length 8) to E8: the nearest integer or half-integer point with an even sum."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(-1) <= (
        (points - half_integer) ** 2
    ).sum(-1)
    return np.where(use_integer[..., None], integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(-1)[..., None]
    return rounded + is_max_error * (rounded.sum(-1) % 2)[..., None] * np.copysign(
        1, error
    )


def probe_cells(points: np.ndarray, probes: int) -> np.ndarray:
    """Hash the home cell and the `probes` nearest neighbouring cells for points of shape (n, blocks, 8)."""
    n_points, blocks, _ = points.shape
    home = nearest_lattice_points(points)
    proximity = ((points - home).reshape(-1, 8) @ NEIGHBOURS.T).reshape(n_points, -1)
    nearest = np.argpartition(-proximity, probes, axis=1)[:, :probes]
    # The hash is linear in the doubled coordinates, so a neighbour's hash is the home hash plus the offset's hash.
    factors = (
        mix64(np.arange(1, 8 * blocks + 1, dtype=np.uint64))
        .view(np.int64)
        .reshape(blocks, 8)
    )
    home_hash = ((2 * home).astype(np.int64) * factors).sum((1, 2))[:, None]
    offset_hashes = (factors @ (2 * NEIGHBOURS.T).astype(np.int64)).ravel()
    return np.hstack([home_hash, home_hash + offset_hashes[nearest]])


@dataclass(frozen=True)
class LatticeTables:
    """Lattice LSH tables. Projections are derived from the seed, so they are identical in every task."""

    tables: int
    blocks: int
    probes: int
    scale: float
    seed: int

    @classmethod
    def plan(
        cls, group_size: int, threshold: float, recall: float, probes: int, seed: int
    ) -> "LatticeTables":
        """Size the tables by hashing random pairs. After projection, collision probability depends only on distance."""
        scale = _THRESHOLD_DEVIATION / math.sqrt(max(2 - 2 * threshold, 1e-6))
        rng = np.random.default_rng(seed)

        def estimate_collision_probability(
            distance: float, blocks: int, n_probes: int
        ) -> float:
            points = rng.uniform(0, 2, (_TRIAL_PAIRS, blocks, 8))
            perturbed = points + rng.normal(0, distance * scale, points.shape)
            collisions = (
                (probe_cells(points, n_probes) == probe_cells(perturbed, 0))
                .any(1)
                .sum()
            )
            return (collisions + 1) / (_TRIAL_PAIRS + 2)

        p_unrelated = estimate_collision_probability(math.sqrt(2), 1, 0)
        # With a single block, a vector's cells across all tables would cover most of its group.
        blocks = max(
            2,
            math.ceil(
                math.log(_CELL_VECTORS / max(group_size, 1)) / math.log(p_unrelated)
            ),
        )
        p_threshold = estimate_collision_probability(
            _THRESHOLD_DEVIATION / scale, blocks, probes
        )
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-p_threshold)),
            blocks,
            probes,
            scale,
            seed,
        )

    def cells(self, unit_vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return cell keys of shape (vectors, tables, 1 + probes), with the home cell first."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        width = self.tables * self.blocks * 8
        points = unit_vectors @ rng.normal(
            0, self.scale, (unit_vectors.shape[1], width)
        ) + rng.uniform(0, 2, width)
        chunks = np.array_split(points, -(-len(points) // _CHUNK_VECTORS))
        cells = np.concatenate(
            [
                probe_cells(chunk.reshape(-1, self.blocks, 8), self.probes)
                for chunk in chunks
            ]
        )
        salts = mix64(
            groups.view(np.uint64)[:, None] + np.arange(self.tables, dtype=np.uint64)
        )
        return (
            cells.reshape(len(unit_vectors), self.tables, -1)
            ^ salts.view(np.int64)[..., None]
        )


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    group_column: str | None = "label",
    recall: float = 0.999,
    probes: int = 2,
    seed: int = 0,
    block_load: int = links.BLOCK_LOAD,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity, computed in double precision, is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of other rows linked directly),
    `component_id` (the smallest id in the connected component) and `kept` (whether the row has that id).
    Only rows with the same `group_column` value and vector length are compared. A row has no links if
    its group is null, or its vector is null, empty, zero or has a null or non-finite element. Duplicate
    rows count as copies of each other, and null ids sort last. Other columns are ignored, and empty
    input produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    label = col(group_column) if group_column else lit(0)
    vector = col("embedding")
    is_finite = forall(
        vector,
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < math.inf),
    )
    is_valid = coalesce(
        label.isNotNull() & is_finite & exists(vector, lambda value: value != 0),
        lit(False),
    )
    prepared = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        compute_digest(to_json(struct(label.alias("label"), vector))).alias("digest"),
        xxhash64(label, size(vector)).alias("group"),
        when(is_valid, vector).alias("vector"),
    )
    with scratch_tables(embeddings.sparkSession) as materialize:
        rows = materialize(prepared)
        valid_rows = rows.where(isnotnull("vector"))
        max_group_size = (
            valid_rows.groupBy("group").count().agg(F.max("count")).first()[0] or 0
        )
        tables = LatticeTables.plan(max_group_size, threshold, recall, probes, seed)
        nodes = materialize(
            links.deduplicate_by_digest(valid_rows, "vec_id", "group", "vector")
        )
        vectors = nodes.select("node", "copies", "group", "vector")
        hashed = materialize(
            map_batches(
                vectors,
                partial(_hash_vectors, tables),
                "node bigint, cells array<bigint>",
            )
        )

        members = hashed.select("node", posexplode("cells").alias("place", "cell"))
        cells = members.groupBy("cell").agg(
            count("*").alias("members"),
            bool_or(col("place") % (1 + probes) == 0).alias("is_home"),
        )
        candidate_cells = cells.where(col("is_home") & (col("members") > 1)).withColumn(
            "load", col("members")
        )
        tiled = links.assign_tiles(
            members.drop("place"), candidate_cells, ["cell"], block_load
        )
        tiles = links.by_tile(
            tiled.join(vectors.join(hashed, "node"), "node"), ["cell"]
        )
        verified_links = materialize(
            map_batches(
                tiles, partial(_verify_cosines, tables, threshold), links.LINKS_SCHEMA
            )
        )
        components = links.assign_components(
            valid_rows, rows.where(isnull("vector")), nodes, verified_links, "vec_id"
        )
        return settle(components.drop(*links.DIGEST_COLUMNS))


def _rescale_vectors(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rescale as doubles to avoid overflow and underflow when squaring. Power-of-two scaling preserves cosines."""
    values = values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets)))


def _hash_vectors(tables: LatticeTables, batches: Batches):
    for batch in batches:
        values, offsets = flatten_lists(batch["vector"])
        values = _rescale_vectors(values, offsets)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            vectors = values[offsets[rows, None] + np.arange(length)]
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            cells = tables.cells(unit_vectors, batch["group"].to_numpy()[rows])
            yield batch["node"].take(rows), list_column(
                cells.ravel(), np.full(len(rows), cells[0].size)
            )


def _verify_cosines(tables: LatticeTables, threshold: float, batches: Batches):
    for batch, tiles in links.rebatch_by_tile(batches, ["cell"]):
        values, offsets = flatten_lists(batch["vector"])
        values = _rescale_vectors(values, offsets)
        groups = batch["group"].to_numpy()
        matches = []
        for tile, pair_mask in links.tile_pairs(batch, tiles):
            # All rows in a tile belong to one group, unless two cell keys collide.
            for group in set(groups[tile].tolist()):
                group_indices = np.flatnonzero(groups[tile] == group)
                rows = tile.start + group_indices
                vectors = values[
                    offsets[rows, None]
                    + np.arange(offsets[rows[0] + 1] - offsets[rows[0]])
                ]
                dot_products = vectors @ vectors.T
                cosines = dot_products / np.sqrt(
                    np.outer(dot_products.diagonal(), dot_products.diagonal())
                )
                matches.append(
                    rows[
                        np.argwhere(
                            (cosines >= threshold)
                            & pair_mask[group_indices][:, group_indices]
                        )
                    ]
                )
        matches = np.concatenate(matches)
        cells = flatten_lists(batch["cells"])[0].reshape(
            batch.num_rows, tables.tables, -1
        )
        is_first_cell = (
            _first_shared_cell(cells, matches)
            == batch["cell"].to_numpy()[matches[:, 0]]
        )
        yield links.summarize_links(batch, [matches[is_first_cell]])


def _first_shared_cell(cells: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each pair's smallest shared home cell in the first table where it collides, so it is counted once."""
    shared_cells = np.zeros(len(pairs), np.int64)
    pending = np.arange(len(pairs))
    for table in range(cells.shape[1]):
        left = cells[pairs[pending, 0], table]
        right = cells[pairs[pending, 1], table]
        left_hit = (right == left[:, :1]).any(1)
        right_hit = (left == right[:, :1]).any(1)
        shared_cells[pending] = np.where(
            left_hit & (~right_hit | (left[:, 0] < right[:, 0])),
            left[:, 0],
            right[:, 0],
        )
        pending = pending[~(left_hit | right_hit)]
    shared_cells[pending] = 0
    return shared_cells
