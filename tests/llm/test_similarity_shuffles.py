"""Tests for the similarity join's shuffle volume when its tables are too large to broadcast."""

from contextlib import contextmanager

from gridmart.llm import jaccard_forest
from gridmart.llm.scratch import scratch_tables
from tests.llm.corpora import make_documents, replace_random_words, random_text
from tests.support import assert_rows_equal, settings


def _shuffled_bytes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_bytes(plan.finalPhysicalPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        _shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size())
    )


def test_near_duplicates_are_shuffled_once_for_lookup_and_once_for_comparison(
    spark, monkeypatch
):
    shuffle_sizes = []

    @contextmanager
    def spy_scratch_tables(session):
        with scratch_tables(session) as materialize:

            def spy_materialize(df):
                shuffle_sizes.append(
                    _shuffled_bytes(df._jdf.queryExecution().executedPlan())
                )
                return materialize(df)

            yield spy_materialize

    monkeypatch.setattr(jaccard_forest, "scratch_tables", spy_scratch_tables)
    texts = [
        replace_random_words(random_text(seed, 20_000), seed, edits)
        for seed in range(10)
        for edits in (0, 20)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        linked_df = jaccard_forest.link_similar_texts(
            make_documents(spark, enumerate(texts)).checkpoint()
        )
    assert_rows_equal(
        linked_df.select("doc_id", "n_links", "component_id"),
        [(i, 1, i - i % 2) for i in range(len(texts))],
    )
    assert 1 < sum(shuffle_sizes) / len("".join(texts).encode()) < 2.25
