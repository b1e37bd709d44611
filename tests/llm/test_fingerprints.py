"""Tests that compare differences decoded from fingerprints with exact paragraph set differences."""

from collections import Counter

import numpy as np
import pytest

from gridmart.llm.fingerprints import (
    FINGERPRINT_WIDTH,
    ROWS,
    compare_fingerprints,
    compare_versions,
    paragraph_digests,
)
from tests.llm.corpora import make_documents

VERSION_SCHEMA = "doc_id bigint, old string, new string"


def _make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def _digest_difference(text, other_text):
    digests = set(paragraph_digests((text or "").encode())) - set(
        paragraph_digests((other_text or "").encode())
    )
    return sorted(np.array(list(digests), np.uint64).view(np.int64).tolist())


def test_decoding_recovers_exact_paragraph_differences(spark):
    pairs = [
        (None, ""),
        (None, "a"),
        ("a\n\n b \r\n", "b\na"),
        ("a\na\na", "a"),
        (_make_paragraphs(range(50_000)),) * 2,
    ]
    for size in (5, 3000):
        pairs += [
            (
                _make_paragraphs(range(size)),
                _make_paragraphs(range(shift, size + 2 * shift)),
            )
            for shift in range(0, 200, 7)
        ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)] + [
        (None, "x", "y")
    ] * 2
    comparisons = compare_versions(
        make_documents(spark, rows, VERSION_SCHEMA),
        "old",
        ["new"],
        keep=["old", "new", "row"],
    ).collect()

    assert len(comparisons) == len(rows)
    for row in comparisons:
        (old, new, _), difference = row.row, row.differences.new
        assert (difference.removed, difference.added) == (
            _digest_difference(old, new),
            _digest_difference(new, old),
        )
        old_counts, new_counts = (
            Counter(filter(None, map(str.strip, (text or "").split("\n"))))
            for text in (old, new)
        )
        similarity = (
            (old_counts & new_counts).total() / (old_counts | new_counts).total()
            if old_counts or new_counts
            else 1
        )
        assert difference.likeness == pytest.approx(similarity)
        assert (row.fingerprints.old == row.fingerprints.new) == (
            old_counts == new_counts
        )
    cell_counts = {row.differences.new.cells for row in comparisons}
    assert min(cell_counts) == ROWS * FINGERPRINT_WIDTH and len(cell_counts) > 2


def test_small_differences_decode_from_stored_fingerprints_alone(spark):
    rows = [
        (1, _make_paragraphs(range(999)), _make_paragraphs(range(1, 1000))),
        (2, _make_paragraphs(range(99)), ""),
        (3, None, None),
    ]
    comparisons_df = compare_versions(
        make_documents(spark, rows, VERSION_SCHEMA), "old", ["new"], keep=["doc_id"]
    )
    fingerprints_df = comparisons_df.selectExpr(
        "row.doc_id",
        "fingerprints.old",
        "if(row.doc_id < 3, fingerprints.new, NULL) AS new",
    )
    differences = dict(compare_fingerprints(fingerprints_df, "old", "new").collect())
    assert (differences[1].likeness, differences[2], differences[3].likeness) == (
        0.998,
        None,
        1.0,
    )


def test_handles_single_version_and_empty_input(spark):
    [row] = compare_versions(make_documents(spark, [(1, "a")]), "text").collect()
    assert len(row.fingerprints.text) == 512
    assert (
        compare_versions(
            make_documents(spark, [], VERSION_SCHEMA), "old", ["new"]
        ).collect()
        == []
    )
