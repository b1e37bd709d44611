"""Test the distributed EOS token scan against a sequential read of each file."""

import numpy as np
import pytest

from gridmart.llm.token_counts import count_tokens
from tests.support import assert_rows_equal

EOS_TOKEN_ID = 513


def _expected_document_spans(file_name, token_ids):
    start = ordinal = 0
    for i, token in enumerate(token_ids):
        if token == EOS_TOKEN_ID:
            yield file_name, ordinal, start, i - start, True
            start, ordinal = i + 1, ordinal + 1
    if start < len(token_ids):
        yield file_name, ordinal, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 8), ("<u4", 1), ("<u2", 1 << 21)]
)
def test_token_counts_match_sequential_scan(
    spark, tmp_path, many_partitions, dtype, block_tokens
):
    files = {
        "mixed": np.random.default_rng(0)
        .choice([EOS_TOKEN_ID, 1, 2, 3, 4, 5], 700)
        .tolist(),
        "long": [7] * 103 + [EOS_TOKEN_ID] + [7] * 8 + [EOS_TOKEN_ID] * 9,
        # Adjacent tokens 256 and 2 contain the EOS byte pattern at an unaligned offset.
        "open": [256, 2] * 20,
        "one": [EOS_TOKEN_ID],
        "empty": [],
    }
    for name, token_ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\1" * (name == "long")
        )
    actual = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype, block_tokens
    ).collect()
    expected = [
        row
        for name, token_ids in files.items()
        for row in _expected_document_spans(name, token_ids)
    ]
    assert_rows_equal(
        [(row.file.rpartition("/")[2], *row[1:]) for row in actual], expected
    )


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []
