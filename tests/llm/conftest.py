"""Shared fixtures for Spark settings and tokenizers."""

import os

import pytest
from tokenizers import Tokenizer

from gridmart.llm.tokens import DEFAULT_FILE, Vocabulary
from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions: the operators run many short stages, and three is enough to split groups."""
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that computes reference token IDs directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
