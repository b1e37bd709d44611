"""Tests for the corpus pipeline on sample data with injected documents and on edge-case rows."""

import random
from collections import Counter

import corpus_pipeline
from gridmart.runtime import create_local_relation
from tests.llm.corpora import make_documents, replace_random_words, random_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    sample_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    high_quality_rows = (
        sample_df.join(labels_df.where("quality = 1"), "doc_id")
        .where("lang = 'en'")
        .orderBy("doc_id")
        .collect()
    )
    words = " ".join(row.text for row in high_quality_rows).split()
    rng = random.Random(0)

    def generate_text(num_words):
        return " ".join(rng.choices(words, k=num_words))

    original = generate_text(400)
    shared_passage = generate_text(55)
    injected_texts = {
        -1: generate_text(300),
        -2: "buy!! " * 200,
        -3: original,
        -4: replace_random_words(original, 0, 2),
        -5: original,
        -6: f"{generate_text(200)} {shared_passage} {generate_text(100)}",
        -7: f"{generate_text(100)} {shared_passage}",
        -8: None,
    }
    rows = [
        (doc_id, text, "en", "planted", text and len(text))
        for doc_id, text in injected_texts.items()
    ]
    rows += [
        rows[0],
        (None, generate_text(100), None, None, None),
        *sample_df.collect(),
    ]
    docs_df = make_documents(spark, rows, DOCUMENT_SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    selected, deduplicated, trimmed, mixed = (df.collect() for df in stage_dfs)

    def get_injected_ids(stage_rows):
        return sorted(row.doc_id for row in stage_rows if row.doc_id in injected_texts)

    assert get_injected_ids(selected) == [-7, -6, -5, -4, -3, -1, -1]
    assert (
        get_injected_ids(deduplicated) == get_injected_ids(trimmed) == [-7, -6, -5, -1]
    )
    texts = {row.doc_id: row.text for row in trimmed}
    assert (texts[-1], texts[-5]) == (injected_texts[-1], original) and not any(
        shared_passage in text for text in texts.values()
    )
    assert all(row.n_chars == len(row.text) for row in trimmed) and set(mixed) < set(
        trimmed
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        1 < max(copy_counts.values()) <= 3
        and Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts
    )


def test_keeps_one_near_duplicate_per_group_with_null_or_duplicate_ids(
    spark, sample_dir
):
    groups = {
        "null ids": [None, None, None],
        "one id": [4, 4, 4],
        "mixed": [None, 6, 6, 7],
    }
    rows = [
        (doc_id, replace_random_words(random_text(seed, 300), edit_seed, 1), group)
        for seed, (group, ids) in enumerate(groups.items())
        for edit_seed, doc_id in enumerate(ids)
    ]
    docs_df = make_documents(
        spark, rows * 2, "doc_id bigint, text string, source string"
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(
        spark, docs_df, sample_dir
    ).collect()
    assert sorted((row.source, row.doc_id or 0) for row in deduplicated) == [
        ("mixed", 6),
        ("null ids", 0),
        ("one id", 4),
    ]


def test_every_stage_handles_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, create_local_relation(spark, [], DOCUMENT_SCHEMA), sample_dir
            ).collect()
            == []
        )
