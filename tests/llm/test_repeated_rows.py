"""Skew from one heavily duplicated (id, text) row: results stay correct and no task receives every duplicate."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from gridmart.llm import links, suffix_dedup, training_order
from gridmart.llm.corpus import repeat_rows, row_key
from gridmart.llm.importance import resample_by_importance
from gridmart.llm.jaccard_forest import link_similar_texts
from gridmart.llm.mixing import mix_sources
from tests.llm.corpora import make_documents, replace_random_words, random_text

REPEATS = 900
TEXT = random_text(0, 150)
ROWS = [(7, TEXT)] * REPEATS + [
    (8, replace_random_words(TEXT, 0, 1)),
    (9, random_text(1, 150)),
]


def _max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _spy_on_step(monkeypatch, module, name, metric_fn):
    """Patch a step to record `metric_fn` of its input DataFrame on each call."""
    original_step, metrics = getattr(module, name), []

    def spy(df, *args):
        metrics.append(metric_fn(df))
        return original_step(df, *args)

    monkeypatch.setattr(module, name, spy)
    return metrics


def test_duplicates_appear_once_per_tile_and_all_links_are_counted(spark, monkeypatch):
    max_tile_sizes = _spy_on_step(
        monkeypatch,
        links,
        "by_tile",
        lambda df: _max_group_size(df, "tree", "prefix", *links.TILE_KEYS),
    )
    row_counts = Counter(
        map(
            tuple,
            link_similar_texts(make_documents(spark, ROWS))
            .drop(*links.DIGEST_COLUMNS)
            .collect(),
        )
    )
    assert row_counts == {
        (7, REPEATS, 7, True): REPEATS,
        (8, REPEATS, 7, False): 1,
        (9, 0, 9, True): 1,
    }
    assert max(max_tile_sizes) == 2


def test_passages_of_duplicate_rows_are_compared_once(spark, monkeypatch):
    max_span_counts = _spy_on_step(
        monkeypatch,
        suffix_dedup,
        "_merge_spans",
        lambda df: _max_group_size(df, "node"),
    )
    num_bytes = len(TEXT.encode())
    deduped_df = suffix_dedup.cut_repeats(
        make_documents(spark, [*ROWS[:REPEATS], (8, f"<{TEXT}>")])
    )
    assert Counter((row.doc_id, row.kept) for row in deduped_df.collect()) == {
        (7, b""): REPEATS,
        (8, b"<>"): 1,
    }
    assert max(max_span_counts) <= num_bytes


def test_duplicates_are_ranked_across_multiple_partitions(
    spark, frame, many_partitions
):
    ranked_df = resample_by_importance(
        make_documents(spark, ROWS),
        frame("doc_id bigint, quality int", [(9, 1)]),
        k=500,
    )
    assert sorted((row.sample_rank, row.kept) for row in ranked_df.collect()) == [
        (rank, rank <= 500) for rank in range(1, len(ROWS) + 1)
    ]
    assert _max_group_size(ranked_df, spark_partition_id()) < REPEATS


def test_copy_counts_are_rounded_across_multiple_partitions(spark, many_partitions):
    docs = make_documents(spark, ROWS).withColumn("source", lit("only"))
    mixed_df = mix_sources(docs, share=1.5)
    assert Counter(row.copies for row in mixed_df.collect()) == {
        1: len(ROWS) // 2,
        2: len(ROWS) // 2,
    }
    assert _max_group_size(mixed_df, spark_partition_id()) < REPEATS


def test_duplicates_are_tokenized_by_multiple_tasks(
    spark, vocabulary, ids_of, tmp_path, monkeypatch, many_partitions
):
    max_partition_sizes = _spy_on_step(
        monkeypatch,
        training_order,
        "map_batches",
        lambda df: _max_group_size(df, spark_partition_id()),
    )
    index = training_order.write_training_order(
        make_documents(spark, ROWS), vocabulary, str(tmp_path)
    ).collect()
    sequences = list(
        training_order.read_sequences(f"{tmp_path}/{training_order.FOLDER}")
    )
    sorted_index = sorted(index, key=lambda row: row.sequence_id)
    stream = [
        token
        for row in sorted_index
        for token in sequences[row.slot][: row.n_tokens].tolist()
    ]
    assert stream == [
        token for _, text in ROWS for token in (*ids_of(text), vocabulary.end_id)
    ]
    assert max_partition_sizes[0] < REPEATS


def test_copies_are_distributed_among_duplicates_without_partition_skew(
    spark, many_partitions
):
    docs = make_documents(
        spark,
        [(None, "same", turn) for turn in range(REPEATS)],
        "doc_id bigint, text string, turn int",
    )
    for copies, expected_histogram in (
        (2 * REPEATS, {2: REPEATS}),
        (REPEATS + 5, {1: REPEATS - 5, 2: 5}),
        (1, {1: 1}),
    ):
        repeated_df = repeat_rows(docs, docs.select(*row_key()), lit(copies))
        assert (
            Counter(Counter(row.turn for row in repeated_df.collect()).values())
            == expected_histogram
        )
        assert _max_group_size(repeated_df, spark_partition_id()) <= max(
            1, 0.7 * copies
        )
