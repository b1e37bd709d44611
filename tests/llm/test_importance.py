"""Tests for importance resampling: weights against reference n-gram counts, sampling, and held-out accuracy."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from gridmart.llm.importance import resample_by_importance
from tests.llm.corpora import make_documents, random_text
from tests.support import sample_folder

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    ("sample", "max_labelled"), [("sf0.01", 200_000), ("sf0.1", 1000)]
)
def test_predicts_held_out_labels(spark, sample, max_labelled):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_folder(sample)}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = xxhash64(lit("fold"), "doc_id") > 0
    scored_df = resample_by_importance(
        docs_df, labels_df.where(~is_held_out), max_labelled=max_labelled
    )
    held_out_df = scored_df.join(labels_df.where(is_held_out), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_weights_match_leave_one_out_likelihood_ratio(spark, frame):
    texts = ["a b c", "a b , d", "x x x y", "c a b a", "y , b"]

    def count_ngrams(text):
        words = text.split()
        words = [
            word if word != previous else "again"
            for word, previous in zip(words, [None, *words])
        ]
        return Counter([*words, *zip(words, words[1:])])

    def compute_log_weight(doc_id):
        raw_counts = sum(
            (
                count_ngrams(text)
                for other_id, text in enumerate(texts)
                if other_id != doc_id
            ),
            Counter(),
        )
        target_counts = sum(
            (
                count_ngrams(texts[other_id])
                for other_id in (0, 1)
                if other_id != doc_id
            ),
            Counter(),
        )
        scale = target_counts.total() / raw_counts.total()
        doc_counts = count_ngrams(texts[doc_id])
        total = sum(
            count
            * math.log((target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram, count in doc_counts.items()
        )
        return total * min(1, 6 / doc_counts.total())

    labels_df = frame(
        LABEL_SCHEMA,
        [(0, 1), (1, 1), (1, 1), (2, 0), (3, 1), (3, 0), (4, None), (None, 1)],
    )
    scored_rows = resample_by_importance(
        make_documents(spark, enumerate(texts)), labels_df, k=2, passage_ngrams=6
    ).collect()
    assert {row.doc_id: row.log_weight for row in scored_rows} == pytest.approx(
        {i: compute_log_weight(i) for i in range(5)}
    )
    ranked_rows = sorted(scored_rows, key=lambda row: -row.sample_key)
    assert [(row.sample_rank, row.kept) for row in ranked_rows] == [
        (rank, rank <= 2) for rank in range(1, 6)
    ]


def test_samples_documents_in_proportion_to_weight(spark, frame):
    docs_df = make_documents(
        spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(40_000)]
    )
    labels_df = frame(
        LABEL_SCHEMA, [(doc_id, 1) for doc_id in (*range(0, 600, 2), *range(1, 200, 2))]
    )
    sampled_rows = (
        resample_by_importance(docs_df, labels_df, k=1000).where("kept").collect()
    )
    assert (
        len(sampled_rows) == 1000
        and 700 < sum(row.doc_id % 2 == 0 for row in sampled_rows) < 790
    )


def test_handles_edge_case_rows_missing_labels_and_empty_input(spark, frame):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, random_text(0, 300_000)),
    ]
    scored_rows = resample_by_importance(
        make_documents(spark, rows), frame(LABEL_SCHEMA, [])
    ).collect()
    expected = [
        (1, False),
        (2, False),
        (3, False),
        (None, True),
        (4, True),
        (4, True),
        (5, True),
    ]
    assert Counter((row.doc_id, row.kept) for row in scored_rows) == Counter(expected)
    assert (
        resample_by_importance(
            make_documents(spark, []), frame(LABEL_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )
