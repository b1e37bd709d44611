"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridmart.runtime import create_local_relation

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "row",
    "key",
    "node",
    "size",
    "copies",
    "kept",
    "length",
    "spans",
    "rate",
    "count",
    "a.b",
)


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("aeékmnorst"[int(digit)] for digit in str(7 * word_id))
        for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a three-partition DataFrame with `CONFLICTING_COLUMNS` added to expose column name collisions."""
    return (
        create_local_relation(spark, list(rows), ddl)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        .repartition(3)
    )


def brute_force_components(ids: Sequence[int | None], is_linked) -> list[tuple]:
    """Return (id, n_links, component_id, kept) for each row by evaluating `is_linked(i, j)` on all row pairs."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and is_linked(node, other)}
        for node in nodes
    ]
    results = []
    for node in nodes:
        visited, frontier = {node}, {node}
        while frontier:
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - visited
            )
            visited |= frontier
        component_id = min(
            (ids[member] for member in visited if ids[member] is not None), default=None
        )
        results.append(
            (ids[node], len(neighbours[node]), component_id, ids[node] == component_id)
        )
    return results
