"""Vectorized word hashing over the raw bytes of a batch of texts, with no per-word loop."""

import string

import numpy as np
import pyarrow as pa

from gridmart.llm.batches import expand_counts, flatten_bytes, mix64, counts_to_offsets

_SPACE, _LETTER, _MARK = 0, 1, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_classes(punctuation: str) -> np.ndarray:
    classes = np.full(256, _LETTER, np.uint8)
    classes[list(string.whitespace.encode())] = _SPACE
    classes[list(punctuation.encode())] = _MARK
    return classes


# A word is a run of bytes of the same class. Only ASCII whitespace and punctuation are recognized.
SPLIT_ON_WHITESPACE = _byte_classes("")
SPLIT_ON_PUNCTUATION = _byte_classes(string.punctuation)


def hash_words(
    texts: pa.Array, class_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word in the batch, in order, and the word count per text."""
    data, offsets = flatten_bytes(texts)
    classes = class_lookup.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(classes[bounds[:-1]])
    starts = bounds[word_indices]
    return _hash_spans(data, starts, bounds[word_indices + 1] - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lane_counts = (lengths + 7) >> 3
    span_idx, lane_idx = expand_counts(lane_counts)
    remaining = lengths[span_idx] - 8 * lane_idx
    lanes = uint64_view[starts[span_idx] + 8 * lane_idx] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    prefix_sums = np.cumsum(
        mix64(lanes + remaining.view(np.uint64) * _HASH_MULTIPLIER)
    )[counts_to_offsets(lane_counts)[1:] - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram and the n-gram count per text.

    A text with fewer than `n` words yields a single n-gram of all its words; a text with no words yields none.
    """
    text_idx, word_idx = expand_counts(word_counts)
    padded_idx = np.arange(len(word_hashes)) + (n - 1) * text_idx
    padded = np.zeros(len(word_hashes) + (n - 1) * (len(word_counts) + 1), np.uint64)
    padded[padded_idx] = word_hashes
    ngrams = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        ngrams *= _HASH_MULTIPLIER
        ngrams += padded[shift : shift + len(ngrams)]
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    return mix64(ngrams[padded_idx[word_idx < ngram_counts[text_idx]]]), ngram_counts
