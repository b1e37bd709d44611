"""Tests for the LSH forest against a brute-force all-pairs reference."""

import numpy as np
import pytest

from gridmart.llm.jaccard_forest import DEPTH, link_similar_texts, choose_prefix_lengths
from gridmart.llm.links import DIGEST_COLUMNS
from tests.llm.corpora import (
    brute_force_components,
    make_documents,
    replace_random_words,
    random_text,
)
from tests.support import assert_rows_equal, settings


def _brute_force_jaccard_components(rows, n=5, threshold=0.8):
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }
        for words in tokenized
    ]

    def is_linked(i, j):
        overlap = (
            0 if shingles[i].isdisjoint(shingles[j]) else len(shingles[i] & shingles[j])
        )
        return (
            overlap
            and overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold
        )

    return brute_force_components([doc_id for doc_id, _ in rows], is_linked)


def test_links_and_components_match_brute_force(spark, many_partitions):
    base_text = random_text(0, 150)
    long_text = random_text(1, 150_000)
    boilerplate = random_text(2, 30)
    distinct_words = [f"w{i}" for i in range(14)]
    texts = [replace_random_words(base_text, seed, seed % 4) for seed in range(90)]
    texts += [f"{boilerplate} {random_text(seed, 12)}" for seed in range(100, 140)]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 2000),
        f"{long_text[:2000]} {random_text(3, 3000)}",
        base_text.upper().replace(" ", "\n\t"),
    ]
    texts += [" ".join(distinct_words[:size]) for size in (14, 12, 11)]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "two words",
        "Two  words",
        "two words more",
        "a a a a a a",
        "a a a a a a a a",
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[2]),
        (None, "alone"),
        (5, "another text of id five"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        linked_df = link_similar_texts(make_documents(spark, rows), block_load=16)
    assert_rows_equal(
        linked_df.drop(*DIGEST_COLUMNS), _brute_force_jaccard_components(rows)
    )


def test_finds_all_links_in_sample_data(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert_rows_equal(
        link_similar_texts(docs_df).drop(*DIGEST_COLUMNS),
        _brute_force_jaccard_components(docs_df.collect()),
    )


@pytest.mark.parametrize("recall", [0.9, 0.9999, 0.999999])
def test_prefixes_shorten_to_meet_recall_except_in_high_collision_trees(recall):
    pair_counts = np.zeros((32, DEPTH + 1))
    pair_counts[:4, :DEPTH] = 1e9
    depths = choose_prefix_lengths(pair_counts, 50_000, 0.8, recall)
    miss_probability = np.prod(1 - 0.8**depths)
    assert miss_probability <= 1 - recall and (depths[:4] == DEPTH).all()
    assert (depths == DEPTH).all() or miss_probability > (1 - recall) / 2


def test_handles_empty_input_and_rejects_unreachable_recall(spark):
    assert link_similar_texts(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="cannot reach"):
        link_similar_texts(make_documents(spark, []), threshold=0.1, trees=4)
