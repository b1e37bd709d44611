"""Tests for entropy balancing: hand-computed targets, optimality conditions, and integer copy counts."""

import random
from collections import Counter

import pytest

from gridmart.llm.mixing import balance_rates, mix_sources
from tests.llm.corpora import make_documents
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def _make_source_rows(source, num_words, first_id):
    rng, rows = random.Random(first_id), []
    while num_words:
        size = min(num_words, rng.randint(1, 60))
        rows.append((first_id + len(rows), "\t w\xa0w\n" * size, source))
        num_words -= size
    return rows


def test_mixing_approximates_capped_targets_and_is_deterministic(
    spark, many_partitions
):
    # Sources sort as "B", "a", "z", "é", null and get weights 1, 2, 3, 1, 2. "z" hits its cap first, then "a".
    sizes = {"B": 20_000, "a": 2_500, "z": 100, "é": 3_400, None: 4_000}
    targets = {"B": 5_550, "a": 7_500, "z": 300, "é": 5_550, None: 11_100}
    rows = [
        row
        for i, (source, num_words) in enumerate(sizes.items())
        for row in _make_source_rows(source, num_words - 6, 10_000 * i)
    ]
    rows += [
        row
        for source in sizes
        for row in [(-1, "x y", source)] * 2
        + [(None, "x z", source), (-2, None, source)]
    ]
    docs_df = make_documents(spark, rows, DOCUMENT_SCHEMA)
    mixed_rows = mix_sources(docs_df).collect()

    assert len(mixed_rows) == len(rows)
    sampled_words = Counter()
    for row in mixed_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.rate == pytest.approx(row.target / row.source_size)
        assert row.taken == row.copies * row.size <= 3 * row.size and (
            abs(row.copies - row.rate) < 1 or not row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=3)
    assert_rows_equal(mix_sources(docs_df.repartition(5, "text")), mixed_rows)


def test_rates_match_both_marginals_and_factorize(frame):
    cells = [
        ("a", "en", 400),
        ("a", "fr", 100),
        ("b", "en", 200),
        ("b", "fr", 300),
        ("c", "en", 50),
        ("d", "fr", 0),
    ]
    targets = {
        "source": frame(
            "source string, target double",
            [("a", 600.0), ("b", 400.0), ("c", 0.0), ("d", 5.0)],
        ),
        "lang": frame("lang string, target double", [("en", 500.0), ("fr", 500.0)]),
    }
    balanced_df = balance_rates(
        frame("source string, lang string, size bigint", cells), targets, tolerance=1e-3
    )
    rates = {row.source + row.lang: row.rate for row in balanced_df.collect()}
    assert 400 * rates["aen"] + 100 * rates["afr"] == pytest.approx(600, rel=2e-3)
    assert 400 * rates["aen"] + 200 * rates["ben"] == pytest.approx(500, rel=2e-3)
    assert (
        rates["aen"] * rates["bfr"] == pytest.approx(rates["afr"] * rates["ben"])
        and rates["cen"] == 0
    )


def test_handles_explicit_weights_and_empty_input(spark, frame):
    docs_df = make_documents(
        spark,
        [(1, "a b", "x"), (2, "c " * 200_000, "y"), (3, "", "z")],
        DOCUMENT_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, frame("source string, weight double", [("x", 1.0), ("z", 1.0)])
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)],
    )
    assert mix_sources(make_documents(spark, [], DOCUMENT_SCHEMA)).collect() == []
