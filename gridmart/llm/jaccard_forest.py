"""Join documents on the Jaccard similarity of their word n-grams with an LSH forest (Bawa et al., 2005).

Each text gets a label of eight MinHash digits per tree. The sorted labels form the leaves of a prefix
trie, so the texts under any trie node are contiguous. Two texts with similarity s match to depth d
with probability s^d. The search starts at full depth and shortens the matched prefix, one digit of
one tree at a time, until the target recall is reached for pairs at the threshold. Each step greedily
picks the tree that adds the fewest candidates according to the tries, so trees whose minimum hashes
happen to come from boilerplate keep long prefixes. Candidate pairs are then verified against their
full n-gram sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from gridmart.llm import links
from gridmart.llm.batches import (
    Batches,
    flatten_lists,
    list_column,
    map_batches,
    counts_to_offsets,
    run_bounds,
    slice_batches,
)
from gridmart.llm.corpus import ROW_KEY, KeyBloomFilter, keyed_texts
from gridmart.llm.scratch import Store, scratch_tables, settle
from gridmart.llm.words import SPLIT_ON_WHITESPACE, hash_ngrams, hash_words
from gridmart.operators.joins import join_groups

# Each digit is one byte, so a label fits in a 64-bit integer and a prefix is a bit shift.
DEPTH = 8
_BUCKET_KEYS = ("tree", "prefix")
# Number of n-grams in a text that add as much load to a tile as one extra member.
_GRAMS_PER_LOAD = 2048
_MATRIX_COLUMNS = 4096


def link_similar_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.999999,
    trees: int = 32,
    seed: int = 0,
    block_load: int = links.BLOCK_LOAD,
) -> DataFrame:
    """Link documents whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_links` (number of other rows linked directly), `component_id`
    (the smallest id in the connected component), `kept` (whether that is the row's own id), `digest` and
    `component_digest`, which identifies a single text in the component even if several share that id.

    Text is lowercased and split on ASCII whitespace; n-grams are compared by 64-bit hash. A text with
    fewer than `n` words has one n-gram, and texts that are null or have no words are never linked.
    Duplicate rows count as copies of each other, and non-null ids take precedence over null ids. Long
    texts are not truncated, other columns are ignored, and an empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or (1 - threshold) ** trees > 1 - recall:
        raise ValueError(
            f"{trees} trees cannot reach a recall of {recall} at a threshold of {threshold}"
        )
    texts_df = keyed_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        minhash_schema = (
            "doc_id bigint, digest binary, n_grams bigint, labels array<bigint>"
        )
        minhash_df = store(
            map_batches(
                texts_df,
                partial(_compute_minhash_labels, n, trees, seed),
                minhash_schema,
            )
        )
        non_empty_df = minhash_df.where(col("n_grams") > 0)
        nodes_df = store(
            links.deduplicate_by_digest(non_empty_df, "doc_id", "n_grams", "labels")
        )

        leaves_df = nodes_df.select("node", posexplode("labels").alias("tree", "label"))
        tries_df = store(
            leaves_df.orderBy("tree", "label", "node").withColumn(
                "place", monotonically_increasing_id()
            )
        )
        depths = choose_prefix_lengths(
            _count_matching_pairs(tries_df, trees), nodes_df.count(), threshold, recall
        )

        matched_df = map_batches(
            tries_df,
            partial(_drop_singleton_leaves, depths),
            "tree int, prefix bigint, node bigint",
        )
        members_df = store(matched_df.join(nodes_df.select("node", "n_grams"), "node"))
        load = F.sum(1 + floor(col("n_grams") / _GRAMS_PER_LOAD))
        buckets_df = members_df.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("members"), load.alias("load")
        )
        tiled_df = links.assign_tiles(
            members_df.drop("n_grams"),
            buckets_df.where(col("members") > 1),
            _BUCKET_KEYS,
            block_load,
        )

        # Near-duplicates match in most trees but only need verifying in the first. The labels are enough to
        # determine which members a tile needs, so each text is shuffled to a few tiles instead of all of them.
        earlier_labels = F.slice("labels", 1, col("tree")).alias("earlier_labels")
        tiled_df = tiled_df.join(nodes_df.select("node", "labels"), "node").select(
            *tiled_df.columns, earlier_labels
        )
        candidates_df = map_batches(
            links.by_tile(tiled_df, _BUCKET_KEYS),
            partial(_filter_candidate_members, depths),
            tiled_df.schema.toDDL(),
        )
        tile_texts_df = links.by_tile(
            _join_texts(store(candidates_df), nodes_df, texts_df, store), _BUCKET_KEYS
        )
        links_df = store(
            map_batches(
                tile_texts_df,
                partial(_verify_similarity, n, depths, threshold),
                links.LINKS_SCHEMA,
            )
        )
        return settle(
            links.assign_components(
                non_empty_df,
                minhash_df.where(col("n_grams") == 0),
                nodes_df,
                links_df,
                "doc_id",
            )
        )


def choose_prefix_lengths(
    pair_counts: np.ndarray, num_leaves: int, threshold: float, recall: float
) -> np.ndarray:
    """Choose each tree's prefix length. `pair_counts[tree, depth]` counts the leaf pairs matching to that depth."""
    depth = np.arange(DEPTH + 1)
    log_miss = np.log(np.maximum(1 - threshold**depth, 1e-300))
    # Smooth the costs as if each text had 16 neighbours at similarity 0.5. Without this floor the search would
    # overfit to individual pairs and avoid them, breaking the recall guarantee for those pairs.
    costs = pair_counts + 16 * max(num_leaves, 10_000) * 0.5**depth
    tree_ids = np.arange(len(pair_counts))
    depths = np.full(len(pair_counts), DEPTH)
    while log_miss[depths].sum() > np.log1p(-recall) and depths.max() > 1:
        log_added_cost = np.round(
            8 * np.log2(costs[tree_ids, depths - 1] - costs[tree_ids, depths])
        )
        marginal_cost = 2 ** (log_added_cost / 8) / (
            log_miss[depths] - log_miss[depths - 1]
        )
        depths[np.where(depths > 1, marginal_cost, np.inf).argmin()] -= 1
    return depths


def _hash_text_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    return hash_ngrams(*hash_words(pc.utf8_lower(texts), SPLIT_ON_WHITESPACE), n)


def _compute_minhash_labels(n: int, trees: int, seed: int, batches: Batches):
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=trees * DEPTH, dtype=np.uint32
    ) | np.uint32(1)
    for batch in slice_batches(batches, "text"):
        ngrams, counts = _hash_text_ngrams(batch["text"], n)
        has_ngrams = counts > 0
        keys = (ngrams >> np.uint64(32)).astype(np.uint32)
        starts = counts_to_offsets(counts)[:-1][has_ngrams]
        minhashes = np.empty((len(multipliers), len(starts)), np.uint32)
        permuted = np.empty_like(keys)
        for multiplier, minhash_row in zip(multipliers, minhashes):
            np.minimum.reduceat(
                np.multiply(keys, multiplier, out=permuted), starts, out=minhash_row
            )
        digits = np.zeros((len(counts), len(multipliers)), np.uint8)
        digits[has_ngrams] = (minhashes.T * np.uint32(0x9E3779B1)) >> np.uint32(24)
        labels = list_column(digits.view("<i8").ravel(), np.full(len(counts), trees))
        yield batch["doc_id"], batch["digest"], counts, labels


def _prefixes(labels: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
    return labels >> (8 * (DEPTH - depths))


def _subtries(
    batch: pa.RecordBatch, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and size of each run of leaves sharing a prefix, and whether it may span batches."""
    segment_ids = batch["place"].to_numpy() - np.arange(batch.num_rows)
    bounds = run_bounds(segment_ids, batch["tree"].to_numpy(), prefixes)
    is_boundary = np.zeros(batch.num_rows + 1, bool)
    is_boundary[run_bounds(segment_ids)] = True
    return (
        bounds[:-1],
        np.diff(bounds),
        is_boundary[bounds[:-1]] | is_boundary[bounds[1:]],
    )


def _count_matching_pairs(tries_df: DataFrame, trees: int) -> np.ndarray:
    """Count the leaf pairs that share a prefix, per tree and depth. Depth 0 reuses the counts for depth 1."""

    def count_pairs(batches: Batches):
        for batch in batches:
            tree_ids, labels = batch["tree"].to_numpy(), batch["label"].to_numpy()
            for depth in range(1, DEPTH + 1):
                prefixes = _prefixes(labels, depth)
                starts, sizes, is_open = _subtries(batch, prefixes)
                closed_pairs = np.bincount(
                    tree_ids[starts], ~is_open * sizes * (sizes - 1) / 2
                )
                rows = [
                    (tree_id, depth, 0, 0, closed_pairs[tree_id])
                    for tree_id in np.flatnonzero(closed_pairs)
                ]
                open_runs = zip(starts[is_open], sizes[is_open])
                rows += [
                    (tree_ids[start], depth, prefixes[start], size, 0.0)
                    for start, size in open_runs
                ]
                yield list(zip(*rows))

    partial_counts_df = map_batches(
        tries_df,
        count_pairs,
        "tree int, depth int, prefix bigint, leaves bigint, pairs double",
    )
    num_leaves = F.sum("leaves").cast("double")
    total_pairs = (F.sum("pairs") + num_leaves * (num_leaves - 1) / 2).alias("pairs")
    merged_df = partial_counts_df.groupBy("tree", "depth", "prefix").agg(total_pairs)
    pair_counts = np.zeros((trees, DEPTH + 1))
    for tree, depth, count in (
        merged_df.groupBy("tree", "depth").agg(F.sum("pairs")).collect()
    ):
        pair_counts[tree, depth] = count
    pair_counts[:, 0] = pair_counts[:, 1]
    return pair_counts


def _drop_singleton_leaves(depths: np.ndarray, batches: Batches):
    """Drop leaves with a unique prefix, unless their run may continue in another batch."""
    for batch in batches:
        tree_ids = batch["tree"].to_numpy()
        prefixes = _prefixes(batch["label"].to_numpy(), depths[tree_ids])
        _, sizes, is_open = _subtries(batch, prefixes)
        keep_mask = np.repeat(is_open | (sizes > 1), sizes)
        yield tree_ids[keep_mask], prefixes[keep_mask], batch["node"].to_numpy()[
            keep_mask
        ]


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tiles: list[slice], depths: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile with a mask of its pairs that did not match in an earlier tree, skipping tiles with none."""
    labels, offsets = flatten_lists(batch["earlier_labels"])
    tree_ids = batch["tree"].to_numpy()
    for tile, pair_mask in links.tile_pairs(batch, tiles):
        tree = tree_ids[tile.start]
        earlier_prefixes = _prefixes(
            labels[offsets[tile.start] : offsets[tile.stop]].reshape(
                len(pair_mask), tree
            ),
            depths[:tree],
        )
        pair_mask &= (earlier_prefixes[:, None] != earlier_prefixes[None]).all(2)
        if pair_mask.any():
            yield tile, pair_mask


def _filter_candidate_members(depths: np.ndarray, batches: Batches):
    for batch, tiles in links.rebatch_by_tile(batches, _BUCKET_KEYS):
        is_candidate = np.zeros(batch.num_rows, bool)
        for tile, pair_mask in _iter_candidate_pairs(batch, tiles, depths):
            is_candidate[tile] = pair_mask.any(0) | pair_mask.any(1)
        yield batch.filter(is_candidate).columns


def _join_texts(
    tiled_df: DataFrame, nodes_df: DataFrame, texts_df: DataFrame, store: Store
) -> DataFrame:
    """Add `copies` and `text` to tile members. Tiles are grouped by node first, so each text is joined only once."""
    node_tiles_df = tiled_df.groupBy("node").agg(
        collect_list(struct(*tiled_df.drop("node").columns)).alias("tiles")
    )
    lookup_df = store(
        nodes_df.select(*ROW_KEY, "node", "copies").join(node_tiles_df, "node")
    )
    joined_df = store(
        join_groups(KeyBloomFilter(lookup_df).hits(texts_df), lookup_df, ROW_KEY).drop(
            *ROW_KEY
        )
    )
    return links.deduplicate_node_rows(joined_df).select(
        "node", "copies", "text", inline("tiles")
    )


def _build_ngram_sets(n: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its distinct `grams`. These are about twice as large, so they are built after the shuffle."""
    for batch in slice_batches(batches, "text"):
        ngrams, counts = _hash_text_ngrams(batch["text"], n)
        sets = [
            np.unique(text_ngrams)
            for text_ngrams in np.split(ngrams.view(np.int64), np.cumsum(counts)[:-1])
        ]
        yield batch.drop_columns("text").append_column(
            "grams", list_column(np.concatenate(sets), list(map(len, sets)))
        )


def _verify_similarity(n: int, depths: np.ndarray, threshold: float, batches: Batches):
    for batch, tiles in links.rebatch_by_tile(
        _build_ngram_sets(n, batches), _BUCKET_KEYS
    ):
        ngrams, offsets = flatten_lists(batch["grams"])
        similar_pairs = []
        for tile, pair_mask in _iter_candidate_pairs(batch, tiles, depths):
            sizes = np.diff(offsets[tile.start : tile.stop + 1])
            intersections = _count_intersections(
                ngrams[offsets[tile.start] : offsets[tile.stop]], sizes
            )
            pair_mask &= (
                intersections / (sizes[:, None] + sizes - intersections) >= threshold
            )
            similar_pairs.append(tile.start + np.argwhere(pair_mask))
        yield links.summarize_links(batch, similar_pairs)


def _count_intersections(ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of n-gram sets by multiplying their incidence matrix by its transpose."""
    order = np.argsort(ngrams)
    doc_freqs = np.diff(run_bounds(ngrams[order]))
    is_shared = doc_freqs > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(is_shared, doc_freqs)]
    ]
    columns = np.repeat(np.arange(is_shared.sum()), doc_freqs[is_shared])
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
