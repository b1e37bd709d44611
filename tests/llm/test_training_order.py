"""Tests for training shards: lossless round trips, resumable reads and sequence permutation."""

import zlib

import numpy as np
import pytest

from gridmart.llm.training_order import (
    FOLDER,
    permute,
    read_sequences,
    write_training_order,
)
from tests.llm.corpora import make_documents, random_text


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_a_bijection(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(20_000)
    orderings = [
        indices,
        permute(indices, len(indices), "one"),
        permute(indices, len(indices), "two"),
    ]
    assert (
        np.abs(np.corrcoef([*orderings, np.roll(orderings[1], 1)]) - np.eye(4)).max()
        < 0.03
    )
    assert permute(np.array([10**12 - 1]), 10**12, "one")[0] < 10**12


def test_shards_round_trip_and_reads_are_resumable(
    spark, vocabulary, ids_of, tmp_path, many_partitions
):
    rows = [
        (None, "no id"),
        (0, None),
        (1, ""),
        (2, "twice <|endoftext|>"),
        (2, "twice <|endoftext|>"),
    ]
    rows += [(3, random_text(0, 9000)), *((i, random_text(i, i)) for i in range(4, 60))]
    stream = [token for _, text in rows for token in (*ids_of(text), vocabulary.end_id)]
    options = {"key": "k", "sequence_length": 50, "shard_sequences": 64}
    index = write_training_order(
        make_documents(spark, rows[::-1]), vocabulary, str(tmp_path), **options
    ).collect()
    folder = str(tmp_path / FOLDER)
    sequences = list(read_sequences(folder))

    index.sort(key=lambda row: row.sequence_id)
    assert [row.slot for row in index] == permute(
        np.arange(len(sequences)), len(sequences), "k"
    ).tolist()
    padding = [vocabulary.end_id] * (-len(stream) % 50)
    assert (
        padding
        and [token for row in index for token in sequences[row.slot]]
        == stream + padding
    )
    assert sum(row.n_tokens for row in index) == len(stream)
    shards = [path.read_bytes() for path in sorted((tmp_path / FOLDER).glob("shard-*"))]
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:100]) == row.crc32
        for row in index
    )
    for slot in (1, 64, 100, len(sequences)):
        assert np.array_equal(list(read_sequences(folder, slot)), sequences[slot:])

    write_training_order(
        make_documents(spark, rows).coalesce(1),
        vocabulary,
        str(tmp_path / "again"),
        waves=1,
        **options,
    )
    assert [
        path.read_bytes()
        for path in sorted((tmp_path / "again" / FOLDER).glob("shard-*"))
    ] == shards


def test_empty_input_writes_no_sequences(spark, vocabulary, tmp_path):
    assert (
        write_training_order(
            make_documents(spark, []), vocabulary, str(tmp_path)
        ).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path / FOLDER))) == []
