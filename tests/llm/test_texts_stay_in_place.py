"""Test that steps shuffle only the texts they need and that prefiltering never changes the result."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, md5, repeat

from gridmart.llm import corpus, jaccard_forest
from gridmart.llm.corpus import repeat_rows, row_key
from gridmart.operators.joins import MAX_BROADCAST_GROUPS, join_groups
from tests.llm.corpora import make_documents, replace_random_words, random_text
from tests.support import settings


def _shuffled_text_bytes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_text_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _shuffled_text_bytes(plan.plan())
    shuffles_text = (
        plan.nodeName() == "Exchange" and "text:" in plan.schema().catalogString()
    )
    node_bytes = plan.metrics().apply("dataSize").value() if shuffles_text else 0
    return node_bytes + sum(
        _shuffled_text_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_filtering_rows_avoids_shuffling_text_above_broadcast_limit(spark):
    num_rows = 3 * MAX_BROADCAST_GROUPS
    text_length = 640
    text = repeat(md5(col("id").cast("string")), text_length // 32)
    docs = spark.range(num_rows).select(col("id").alias("doc_id"), text.alias("text"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = repeat_rows(
            docs, docs.select(*row_key()), count_if(col("doc_id") % 2 == 0)
        )
        totals_df = filtered_df.agg(F.sum("doc_id"), F.sum(length("text")))
        assert totals_df.collect() == [
            (sum(range(0, num_rows, 2)), num_rows // 2 * text_length)
        ]
    assert (
        _shuffled_text_bytes(totals_df._jdf.queryExecution().executedPlan())
        < 0.01 * num_rows * text_length
    )


@pytest.mark.parametrize("words", [1, 16, 1 << 19])
def test_copy_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(corpus, "FILTER_WORDS", words)
    rows = [(i % 50 or None, "x" * i or None) for i in range(400)]
    rows += rows[:40]
    docs = make_documents(spark, rows)
    copy_counts_df = docs.select(*row_key(), (length("text") % 4).alias("copies"))
    repeated_rows = (
        repeat_rows(docs, copy_counts_df, F.sum("copies"))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(map(tuple, repeated_rows)) == Counter(
        row for row in rows for _ in range(len(row[1] or "") % 4)
    )


def test_only_texts_in_candidate_pairs_are_fetched_for_comparison(spark, monkeypatch):
    fetched_counts = []

    def spy_join_groups(texts_df, *args):
        fetched_counts.append(texts_df.count())
        return join_groups(texts_df, *args)

    monkeypatch.setattr(jaccard_forest, "join_groups", spy_join_groups)
    rows = [(seed, random_text(seed, 150)) for seed in range(100)] + [
        (100, replace_random_words(random_text(0, 150), 0, 1))
    ]
    linked_df = jaccard_forest.link_similar_texts(make_documents(spark, rows))
    assert sorted(row.doc_id for row in linked_df.where("n_links > 0").collect()) == [
        0,
        100,
    ]
    assert 2 <= max(fetched_counts) < 10
