"""Tests for n-gram hashing, tokenization, connected components, file I/O and row replication."""

import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from tokenizers import Tokenizer

from gridmart.llm.corpus import repeat_rows, row_key
from gridmart.llm.files import create_file, list_files, create_output_folder, open_file
from gridmart.llm.links import connected_components
from gridmart.llm.scratch import scratch_tables
from gridmart.llm.tokens import Vocabulary
from gridmart.llm.words import SPLIT_ON_WHITESPACE, hash_ngrams, hash_words
from gridmart.sources import storage
from tests.llm.corpora import make_documents, random_text
from tests.support import assert_rows_equal


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é \n", max_size=40), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_ngram_hashes_match_iff_ngrams_match(texts, n):
    word_lists = [re.findall("[^ \n]+", text) for text in texts]
    ngrams = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))]
        for words in word_lists
    ]
    hashes, counts = hash_ngrams(
        *hash_words(pa.array(["skipped", *texts]).slice(1), SPLIT_ON_WHITESPACE), n
    )
    assert counts.tolist() == list(map(len, ngrams))
    pairs = set(zip(hashes.tolist(), sum(ngrams, [])))
    assert len(pairs) == len(set(hashes.tolist())) == len(set(sum(ngrams, [])))


def test_token_ids_match_tokenizers_library(vocabulary, ids_of):
    rng = random.Random(0)
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        "",
        " ",
        "it's  \n\n x\t",
        "a <|endoftext|> b",
        " " * 30_000 + "x",
        "ab" * 15_000,
        random_text(1, 8000),
    ]
    texts += [
        "".join(f"a{char}'s 1{char} " for char in rng.sample(characters, 50))
        for _ in range(400)
    ]
    ids, counts = vocabulary.encode(pa.array(texts))
    expected = [[*ids_of(text), vocabulary.end_id] for text in texts]
    assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(
        expected, []
    )


def test_vocabulary_supports_special_token_matching_and_custom_tokenizers(spark):
    special_vocabulary = Vocabulary(spark, end_id=2, match_special=True)
    assert special_vocabulary.encode(pa.array(["<|endoftext|>"]))[0].tolist() == [
        50256,
        2,
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Some Words", add_special_tokens=False).ids
    )
    assert Vocabulary(spark, path).encode(pa.array(["Some Words"]))[0].tolist() == [
        *expected,
        49407,
    ]


@pytest.mark.parametrize("task_edges", [10, 1000])
def test_connected_components_of_shuffled_chain_star_and_self_loops(frame, task_edges):
    chain = random.Random(0).sample(range(1, 41), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
        (100, 500),
    ]
    expected = [(node, 1) for node in range(2, 41)] + [
        (node, 100) for node in (*range(101, 400), 500)
    ]
    assert_rows_equal(
        connected_components(
            frame("a bigint, b bigint", edges).repartition(8, "a"), task_edges
        ),
        expected,
    )


def test_repeat_rows_distributes_copies_among_duplicates(spark):
    docs = make_documents(
        spark, [(1, "a"), (1, "a"), (1, "bb"), (None, None), (2, "dropped")]
    )
    copies = when(col("text") == "a", 3).when(col("doc_id") == 2, 0).otherwise(1)
    repeated_df = repeat_rows(
        docs, docs.select(*row_key(), copies.alias("copies")), F.max("copies")
    )
    assert repeated_df.columns == docs.columns
    assert_rows_equal(
        repeated_df.select("doc_id", "text"), [(1, "a")] * 3 + [(1, "bb"), (None, None)]
    )


def test_repeat_rows_distinguishes_rows_by_extra_key_columns(spark):
    docs = make_documents(
        spark,
        [(1, "a", "web"), (1, "a", None)],
        "doc_id bigint, text string, source string",
    )
    copy_counts_df = docs.select(
        *row_key(), "source", when(isnull("source"), 3).otherwise(0).alias("copies")
    )
    assert_rows_equal(
        repeat_rows(docs, copy_counts_df, F.sum("copies"), by=["source"]).select(
            "source"
        ),
        [(None,)] * 3,
    )


def test_file_writes_are_atomic(spark, tmp_path):
    folder = create_output_folder(spark, str(tmp_path / "with space%20"), "files")
    with pytest.raises(RuntimeError), create_file(f"{folder}/lost.bin") as file:
        file.write(b"half")
        raise RuntimeError("the executor is lost")
    for _ in range(2):
        with create_file(f"{folder}/whole.bin") as file:
            file.write(b"whole")
    [file_entry] = list_files(spark, folder).collect()
    with open_file(file_entry.file) as file:
        assert file.read() == b"whole"
    with pytest.raises(FileExistsError):
        create_output_folder(spark, str(tmp_path / "with space%20"), "files")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        [path] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert storage.exists(spark, path)
    assert not storage.exists(spark, path)
