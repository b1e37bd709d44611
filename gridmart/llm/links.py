"""Shared near-duplicate helpers that turn candidate buckets into links, and links into connected components.

Pairs are never materialized as rows. Exact duplicates collapse into one node. Each bucket is compared
in tiles of bounded size, and a tile emits only per-node link counts and a spanning forest. Even a
skewed bucket with a third of all rows is therefore split into normal-sized tasks without losing links.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from gridmart.llm.batches import Batches, Columns, map_batches, run_bounds
from gridmart.llm.scratch import scratch_tables, settle
from gridmart.operators.joins import attach_summary
from gridmart.runtime import shuffle_partitions

BLOCK_LOAD = 256
TILE_KEYS = ("first_block", "second_block")
LINKS_SCHEMA = "node bigint, n_links bigint, root bigint"
DIGEST_COLUMNS = ("digest", "component_digest")


def deduplicate_by_digest(
    rows: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Return one row per `digest` with its smallest id, its number of `copies` and a `node` id.

    Node ids depend on row order, so the result must be materialized before use.
    """
    extra_aggs = [any_value(name).alias(name) for name in extra_columns]
    nodes = rows.groupBy("digest").agg(
        F.min(id_column).alias(id_column), F.count("*").alias("copies"), *extra_aggs
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def deduplicate_node_rows(node_rows: DataFrame) -> DataFrame:
    """Deduplicate the results computed from each copy of a node. Only nodes with `copies` > 1 are shuffled."""
    return node_rows.where(col("copies") == 1).unionByName(
        node_rows.where(col("copies") > 1).distinct()
    )


def assign_tiles(
    members: DataFrame, buckets: DataFrame, keys: Sequence[str], block_load: int
) -> DataFrame:
    """Split the given buckets into blocks and replicate each `node` to every tile (block pair) that includes it.

    `buckets` must have the `keys`, the number of `members` and their total `load`, at least one per member.
    """
    n_blocks = least(ceil(col("load") / block_load), col("members")).cast("int")
    with_counts = attach_summary(
        members,
        buckets.select(*keys, "members", n_blocks.alias("blocks")),
        keys,
        "members",
    )
    exploded = with_counts.select(
        *members.columns,
        pmod(F.hash("node"), col("blocks")).alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
    )
    return exploded.withColumns(
        dict(zip(TILE_KEYS, (least("block", "other"), greatest("block", "other"))))
    ).drop("other")


def by_tile(tiled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort so that each tile's rows are contiguous, as `rebatch_by_tile` requires."""
    return tiled.repartition(
        shuffle_partitions(tiled.sparkSession), *keys, *TILE_KEYS
    ).sortWithinPartitions(*keys, *TILE_KEYS)


def rebatch_by_tile(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches to tile boundaries and yield each batch with the row slices of its tiles."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = run_bounds(
            *(batch[name].to_numpy() for name in (*keys, *TILE_KEYS))
        ).tolist()
        remainder = batch.slice(bounds[-2])
        if bounds[-2]:
            yield batch.slice(0, bounds[-2]), [
                slice(*tile) for tile in pairwise(bounds[:-1])
            ]
    if remainder is not None:
        yield remainder, [slice(0, remainder.num_rows)]


def tile_pairs(
    batch: pa.RecordBatch, tiles: Iterable[slice]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile with a square mask of the row pairs to compare, covering each pair once per bucket."""
    blocks = batch["block"].to_numpy()
    is_diagonal = batch[TILE_KEYS[0]].to_numpy() == batch[TILE_KEYS[1]].to_numpy()
    order = np.where(is_diagonal, np.arange(len(blocks)), blocks)
    for tile in tiles:
        yield tile, order[tile, None] < order[None, tile]


def summarize_links(batch: pa.RecordBatch, links: Sequence[np.ndarray]) -> Columns:
    """Aggregate arrays of linked row pairs into `LINKS_SCHEMA` columns.

    Link counts include duplicate copies, and `root` is the smallest reachable node.
    """
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    pairs = np.concatenate([np.empty((0, 2), np.int64), *links])
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    left = inverse[pairs[:, 0]]
    right = inverse[pairs[:, 1]]
    n_links = np.zeros(len(node_ids), np.int64)
    np.add.at(n_links, left, copies[pairs[:, 1]])
    np.add.at(n_links, right, copies[pairs[:, 0]])
    is_linked = n_links > 0
    return (
        node_ids[is_linked],
        n_links[is_linked],
        node_ids[_find_component_roots(len(node_ids), left, right)[is_linked]],
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _contract_local_edges(task_edges: int, batches: Batches):
    """Contract a task's edges into star graphs with the same connectivity, about `task_edges` edges at a time."""
    edge_buffer, n_buffered = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            edge_buffer.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            n_buffered += batch.num_rows
        if edge_buffer and (batch is None or n_buffered >= task_edges):
            nodes, inverse = np.unique(
                np.concatenate(edge_buffer).ravel(), return_inverse=True
            )
            yield nodes, nodes[
                _find_component_roots(len(nodes), inverse[::2], inverse[1::2])
            ]
            edge_buffer, n_buffered = [], 0


def connected_components(edges: DataFrame, task_edges: int = 500_000) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. `edges` must have two columns.

    Each task first contracts about `task_edges` edges locally. Small-star and large-star steps
    (Kiveris et al., 2014) then alternate until only stars remain, which takes a logarithmic number of
    steps even for a chain. A node's edges are never collected in one task. `edges` is read twice.
    """
    node, high, low, min_neighbour = (
        col(name) for name in ("node", "high", "low", "least")
    )
    coalesced = edges.coalesce(edges.count() // task_edges + 1)
    edges = map_batches(
        coalesced, partial(_contract_local_edges, task_edges), "high bigint, low bigint"
    )
    with scratch_tables(edges.sparkSession) as materialize:
        for step in count():
            edges = materialize(edges.where(high != low).distinct())
            endpoints = edges.select(explode(array(high, low)).alias("node"), low)
            nodes = materialize(
                endpoints.groupBy(node).agg(
                    F.min(low).alias("least"), F.count("*").alias("degree")
                )
            )
            if nodes.where((min_neighbour < node) & (col("degree") > 1)).isEmpty():
                return settle(edges.toDF("node", "root"))
            join_key, new_high = (
                ("low", high)
                if step % 2
                else ("high", when(low == min_neighbour, high).otherwise(low))
            )
            joined = attach_summary(
                edges, nodes.withColumnRenamed("node", join_key), [join_key], "degree"
            )
            edges = joined.select(new_high.alias("high"), min_neighbour.alias("low"))


def assign_components(
    rows: DataFrame,
    singletons: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    id_column: str,
) -> DataFrame:
    """Assign a connected component to the `rows` that `nodes` was built from, and to the `singletons`.

    Returns the id, `n_links`, `component_id`, `kept` and `DIGEST_COLUMNS`. A component is identified by
    the id and digest of its first row, ordered by id (nulls last) and then by digest.
    """
    n_links = zeroifnull("n_links") + col("copies") - 1
    linked = settle(
        nodes.select("node", "digest", id_column, "copies")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .withColumns({"n_links": n_links, "root": coalesce("root", "node")})
    )
    first_row = F.min(struct(isnull(id_column), id_column, "digest"))
    components = linked.groupBy("root").agg(
        first_row[id_column].alias("component_id"),
        first_row["digest"].alias("component_digest"),
        F.count("*").alias("nodes"),
    )
    labelled = attach_summary(linked, components, ["root"], "nodes").select(
        *DIGEST_COLUMNS, "copies", "n_links", "component_id"
    )
    members = attach_summary(
        rows.select(id_column, "digest"), labelled, ["digest"], "copies"
    ).drop("copies")
    singleton_columns = {
        "n_links": lit(0),
        "component_id": col(id_column),
        "component_digest": col("digest"),
    }
    singleton_rows = singletons.select(id_column, "digest").withColumns(
        singleton_columns
    )
    is_kept = col(id_column).eqNullSafe(col("component_id")).alias("kept")
    return members.unionByName(singleton_rows).select(
        id_column, "n_links", "component_id", is_kept, *DIGEST_COLUMNS
    )
