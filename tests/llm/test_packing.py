"""Tests for sequence packing: every token is packed exactly once, and the search improves on best-fit decreasing."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gridmart.llm.jobs import packed_documents
from gridmart.llm.packing import (
    EvolutionConfig,
    Island,
    chunk_documents,
    assemble_sequences,
    pack_pieces,
)
from tests.llm.corpora import make_documents, random_text
from tests.support import assert_rows_equal

CHUNK_SCHEMA = "doc_id bigint, piece int, length bigint"


def _split_into_chunks(token_ids, capacity):
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    return [
        (max(end - capacity, 0), tuple(token_ids[max(end - capacity, 0) : end]))
        for end in ends
    ]


def test_sequences_contain_every_chunk_exactly_once(spark, vocabulary, ids_of):
    rows = [(doc_id, random_text(doc_id, doc_id % 50)) for doc_id in range(200)]
    rows += [
        (200, None),
        (None, "no id"),
        rows[7],
        (201, " a" * 63),
        (202, " a" * 64),
        (203, random_text(0, 20_000)),
    ]
    packed_df = pack_pieces(
        chunk_documents(make_documents(spark, rows), vocabulary, 64),
        64,
        EvolutionConfig(pool_pieces=50),
    )
    chunk_counts = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) == sequence.length <= 64 and sequence.offsets[0] == 0
        chunk_counts.update(
            zip(
                sequence.doc_ids,
                (
                    tuple(chunk.tolist())
                    for chunk in np.split(token_ids, sequence.offsets[1:])
                ),
            )
        )
    tokenized_docs = [
        (doc_id, [*ids_of(text), vocabulary.end_id]) for doc_id, text in rows
    ]
    assert chunk_counts == Counter(
        (doc_id, chunk)
        for doc_id, token_ids in tokenized_docs
        for _, chunk in _split_into_chunks(token_ids, 64)
    )


def test_job_chunks_sample_data_and_packs_efficiently(spark, sample_dir, ids_of):
    packed_rows = packed_documents(spark, sample_dir).collect()
    expected = [
        (
            row.doc_id,
            chunk_index,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
        for chunk_index, (start, token_ids) in enumerate(
            _split_into_chunks([*ids_of(row.text), 2], 1024)
        )
    ]
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert (
        len({row.sequence_id for row in packed_rows})
        <= 1.005 * sum(row.length for row in packed_rows) / 1024
    )


def test_evolution_beats_best_fit_decreasing_and_is_deterministic(frame):
    # Generate triples that fill a bin exactly, a known hard case for best-fit decreasing.
    rng, lengths = random.Random(0), []
    for _ in range(60):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    greedy_bin_count = (
        Island(np.array(lengths), 1000, np.random.default_rng(0)).found(1)[0].max() + 1
    )
    chunks_df = frame(
        CHUNK_SCHEMA, [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    )
    packed_rows = pack_pieces(
        chunks_df, 1000, EvolutionConfig(epochs=3, generations=300)
    ).collect()
    assert len({row.sequence_id for row in packed_rows}) <= greedy_bin_count - 4
    assert_rows_equal(
        pack_pieces(
            chunks_df.repartition(4), 1000, EvolutionConfig(epochs=3, generations=300)
        ),
        packed_rows,
    )


def test_handles_empty_input_and_full_chunks_and_rejects_invalid_lengths(
    spark, frame, vocabulary
):
    assert (
        pack_pieces(chunk_documents(make_documents(spark, []), vocabulary)).collect()
        == []
    )
    assert_rows_equal(
        pack_pieces(frame(CHUNK_SCHEMA, [(1, 0, 8), (1, 1, 8)]), 8),
        [(1, 0, 8, 0, 0), (1, 1, 8, 1, 0)],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(frame(CHUNK_SCHEMA, [(1, 0, 9), (2, 0, None)]), 8)
