"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
# Pre-tokenization pattern that splits text into words before byte-level BPE merges are applied.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# On longer runs of whitespace or non-whitespace, tiktoken takes quadratic time or overflows its stack.
_LONGEST_RUN = 20_000
_LONG_RUN = re.compile(rf"(?<!\s)\s{{{_LONGEST_RUN}}}|(?<!\S)\S{{{_LONGEST_RUN}}}")


class Vocabulary:
    """A tokenizer for Spark tasks. The vocabulary file (a few megabytes) is read once and broadcast.

    `path` defaults to the byte-level vocabulary in `TOKENIZER_DIR`. `end_id` is appended to every
    document and defaults to the file's last special token. Unless `match_special` is set, special token
    strings in the input are encoded as ordinary text, so a document cannot inject an end token.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        end_id: int | None = None,
        match_special: bool = False,
    ):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        tokenizer = _load_tokenizer(definition, match_special)
        self.end_id = (
            max(tokenizer.get_added_tokens_decoder()) if end_id is None else end_id
        )
        self.dtype = np.dtype(
            "<u2"
            if max(tokenizer.get_vocab_size() - 1, self.end_id) < 1 << 16
            else "<u4"
        )
        self._match_special = match_special
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, including an `end_id` after each text."""
        encode = _build_encoder(self._definition.value, self._match_special)
        encoded = [encode(text) for text in texts.to_pylist()]
        counts = np.array([len(ids) for ids in encoded])
        return (
            np.insert(np.concatenate(encoded), np.cumsum(counts), self.end_id),
            counts + 1,
        )


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str, match_special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not match_special
    return tokenizer


@lru_cache(maxsize=2)
def _build_encoder(definition: str, match_special: bool) -> Callable[[str], np.ndarray]:
    tiktoken_encoding = _to_tiktoken_encoding(json.loads(definition))
    allowed_special = (
        tiktoken_encoding.special_tokens_set
        if tiktoken_encoding and match_special
        else set()
    )

    def encode(text: str) -> np.ndarray:
        if tiktoken_encoding and (
            len(text) < _LONGEST_RUN or not _LONG_RUN.search(text)
        ):
            return tiktoken_encoding.encode_to_numpy(
                text, allowed_special=allowed_special, disallowed_special=()
            )
        ids = (
            _load_tokenizer(definition, match_special)
            .encode(text, add_special_tokens=False)
            .ids
        )
        return np.array(ids, np.uint32)

    return encode


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a vocabulary to a tiktoken encoding, which produces the same ids six times as fast.

    Return None unless the vocabulary is plain byte-level BPE with ids in merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model.get("type") == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "end_of_word_suffix", "continuing_subword_prefix")
        )
        and all(
            token["special"] and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        return None
    # Byte-level BPE maps printable bytes to themselves and the rest to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(unprintable, 256))
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token_text.translate(codepoint_to_byte).encode("latin-1"): rank
        for token_text, rank in model["vocab"].items()
        if token_text not in special
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
