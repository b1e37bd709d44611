"""Test passage deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from gridmart.llm.jobs import repeated_passages
from gridmart.llm.suffix_dedup import (
    PhraseParser,
    cut_repeats,
    remove_repeats,
    suffix_ranks,
)
from tests.llm.corpora import make_documents, replace_random_words, random_text
from tests.support import assert_rows_equal, settings


def _brute_force_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + window_size])
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[hash(text[i : i + window_size])] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduped_text


def _count_repeated_words(rows, window_size):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        hash(words[i : i + window_size])
        for words in texts
        for i in range(len(words) - window_size + 1)
    )
    for words in texts:
        starts = (
            i
            for i in range(len(words) - window_size + 1)
            if counts[hash(words[i : i + window_size])] > 1
        )
        yield len({position for i in starts for position in range(i, i + window_size)})


def _edge_case_texts(size):
    rng = random.Random(size)

    def random_string(length, alphabet="abcdefghijklmnopqrstuvwxyz"):
        return "".join(rng.choices(alphabet, k=length))

    texts = [
        None,
        "",
        "short",
        "short",
        random_string(size),
        random_string(300_000) + "x" * (size + 1),
    ]
    texts += [
        texts[-1][262_000:262_900],
        "y" * size,
        "z" * 10_000,
        "abc" * size,
        "q" + "bca" * (size // 3),
    ]
    for size_delta in (-1, 0, 0, 1, 2, size // 2):
        for _ in range(4):
            passage = random_string(size + size_delta)
            texts += [
                f"{random_string(rng.randrange(size))}<{passage}>",
                f"[{passage}]{random_string(rng.randrange(size))}",
            ]
    shared_passage = random_string(size + 5)
    base_text = random_text(1, size)
    texts += [
        random_string(rng.randrange(30), "ab")
        + shared_passage[rng.randrange(9) :]
        + random_string(9, "ab")
        for _ in range(150)
    ]
    texts += [replace_random_words(base_text, seed, 3) for seed in range(6)] + [
        base_text,
        base_text,
        base_text + base_text,
    ]
    for _ in range(60):
        patterns = (random_string(rng.randrange(1, 4), "aé") for _ in range(4))
        texts.append(
            "".join(
                pattern * (rng.randrange(size * 5 // 4) // len(pattern.encode()))
                for pattern in patterns
            )
        )
    return texts


@pytest.mark.parametrize(("size", "batch_rows"), [(400, 10_000), (400, 23), (24, 200)])
def test_duplicate_spans_match_brute_force(spark, many_partitions, size, batch_rows):
    rows = list(enumerate(_edge_case_texts(size)))
    rows += [rows[4], (None, rows[-1][1][3:]), (6, random_text(2, size))]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        deduped_rows = cut_repeats(make_documents(spark, rows), size).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert_rows_equal(actual, _brute_force_dedup(rows, size))


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
            num_words,
        )
        for (doc_id, num_bytes, spans, deduped_text), num_words in zip(
            _brute_force_dedup(rows, 400), _count_repeated_words(rows, 51)
        )
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir).drop("spans"), expected)


def test_job_reports_passages_over_fifty_words_below_removal_threshold(spark, tmp_path):
    passage_50, passage_51 = (
        " ".join(random.Random(num_words).choices("abcdefgh", k=num_words))
        for num_words in (50, 51)
    )
    texts = [
        f"one {passage_51} two",
        f"{passage_51}\nthree",
        f"four {passage_50} five",
        f"six {passage_50} seven",
        None,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual_df = repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert_rows_equal(
        actual_df, [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    )


@pytest.mark.parametrize(("size", "batch_rows"), [(51, 10_000), (51, 2), (5, 23)])
def test_repeated_word_counts_match_brute_force(
    spark, many_partitions, size, batch_rows
):
    left = random_text(1, size)
    right = random_text(2, size)
    base_text = random_text(3, 6 * size)
    texts = [
        None,
        "",
        " \n" * 300,
        "a " * size,
        "b " * (size + 1),
        "c d " * size,
        left.replace(" ", "\t\n"),
    ]
    texts += [f"{left} own{i} {right}" for i in range(40)]
    texts += [replace_random_words(base_text, seed, 3) for seed in range(6)] + [
        base_text,
        base_text,
        f"{random_text(4, size)} own {random_text(4, size)}",
    ]
    for seed, size_delta in enumerate((-1, 0, 1, size), 5):
        texts += [
            f"{marker}{seed} {random_text(seed, size + size_delta)} {marker}{seed}"
            for marker in "<>"
        ]
    rows = list(enumerate(texts))
    rows += [rows[-3], (None, right), (0, f"{left} {random_text(9, size)}")]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = (
            cut_repeats(make_documents(spark, rows), min_words=size)
            .select("doc_id", "n_repeated_words")
            .collect()
        )
    assert_rows_equal(
        actual,
        [
            (doc_id, num_words)
            for (doc_id, _), num_words in zip(rows, _count_repeated_words(rows, size))
        ],
    )


def test_remove_repeats_preserves_character_boundaries_and_columns(spark):
    passage = random_text(3, 40)
    # In UTF-8, the accented letters before the passage share their last byte, and those after it share their first.
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ĩ{passage}è fin"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    docs = make_documents(spark, rows)
    deduped_df = remove_repeats(docs, 50)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, "one  end"), (2, "two  fin"), *rows[3:]],
    )


def test_remove_repeats_only_removes_spans_matching_predicate(spark):
    short_passage = random_text(4, 20)
    long_passage = random_text(5, 60)
    docs = make_documents(
        spark,
        [
            (1, f"{short_passage}<1>{long_passage}"),
            (2, f"{long_passage}[2]{short_passage}"),
        ],
    )
    deduped_df = remove_repeats(
        docs, 50, only_if=lambda span: F.size(split(span, " ")) > 50
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, f"{short_passage}<1>"), (2, f"[2]{short_passage}")],
    )


def test_dictionary_suffixes_are_ranked_in_byte_order():
    phrases = [b"banana", b"", b"\0\0", b"ananas" * 5, b"\xff", b"nana"]
    ranks, starts = suffix_ranks(pa.array(phrases), 11)
    suffixes = (
        (text[i:], start + i)
        for text, start in zip(phrases, starts)
        for i in range(len(text) + 1)
    )
    ranked_suffixes = {(suffix[:11], ranks[position]) for suffix, position in suffixes}
    ordered_ranks = [rank for _, rank in sorted(ranked_suffixes)]
    assert len(ranked_suffixes) == len(
        dict(ranked_suffixes)
    ) and ordered_ranks == sorted(set(ordered_ranks))


def test_every_window_of_random_bytes_contains_a_complete_phrase():
    parser = PhraseParser(400)
    triggers = parser.triggers(random.Random(0).randbytes(600_000))
    assert (triggers[2:] - triggers[:-2]).max() + parser.trigger_bytes - 1 <= 400
    assert 50 < np.diff(triggers).mean() < 80


def test_text_has_gaps_iff_a_window_lacks_a_complete_phrase():
    parser, outcomes = PhraseParser(24), set()
    for text in (
        text.encode() for text in _edge_case_texts(24) if len(text or "") >= 24
    ):
        triggers = parser.triggers(text)
        starts = np.arange(len(text) - 23)
        triggers_per_window = triggers.searchsorted(
            starts + 24 - parser.trigger_bytes, "right"
        ) - triggers.searchsorted(starts)
        outcomes.add((parser.has_gaps(text, triggers), triggers_per_window.min() < 2))
    assert outcomes == {(True, True), (False, False)}


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(make_documents(spark, [])).collect() == []
    assert cut_repeats(make_documents(spark, []), min_words=51).collect() == []
