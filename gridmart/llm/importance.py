"""Select documents that match a target distribution by importance resampling (Xie et al., 2023).

Two generative bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the positively
labelled documents and one on the whole corpus. A document's importance weight is its likelihood
ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.

The corpus is scanned twice and no text is shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    floor,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from gridmart.llm.batches import Batches, map_batches, run_bounds, slice_batches
from gridmart.llm.corpus import ROW_KEY, keyed_texts
from gridmart.llm.scratch import settle
from gridmart.llm.words import SPLIT_ON_PUNCTUATION, hash_words
from gridmart.operators.ordering import number_rows

# Sentinel hash for a word that repeats the previous one, so all consecutive repeats map to the same feature.
_UNIGRAM_SALT = np.uint64(0x2545F4914F6CDD1D)
_BIGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PSEUDO_COUNT = 1.0


@dataclass(frozen=True)
class NgramModels:
    """N-gram counts per hash bucket for the whole corpus (`raw`) and its positively labelled documents (`target`)."""

    raw: np.ndarray
    target: np.ndarray


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    bucket_bits: int = 16,
    passage_ngrams: int = 256,
    max_labelled: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Score all documents and select `k` of them. `labels` assigns a `quality` of 1 or 0 to some `doc_id`s.

    Returns one row per input row: `doc_id`, `n_ngrams`, `log_weight`, `sample_key` (log weight plus noise),
    `sample_rank` (1-based), `kept` and `digest`. For documents longer than `passage_ngrams`, the log weight
    is normalized to that length to avoid length bias. Scoring is leave-one-out: a document's own counts
    are subtracted from both models, so labelled documents have no advantage.

    `k` defaults to the number of documents above the weight threshold that best separates positive from
    negative labels; if either class is missing, all are kept. At most `max_labelled` labels are used, a seeded
    sample, and only those are broadcast. Null labels are ignored, and conflicts resolve to the lower quality.

    Texts that are null or have no words get a null weight and are never kept. Duplicate rows get the same noise,
    and ties go to the smaller id. Other columns are ignored, and an empty input produces an empty result.
    """
    texts_df = keyed_texts(docs).join(
        broadcast(_sample_labels(labels, max_labelled, seed)), "doc_id", "left"
    )
    models = count_ngrams(texts_df.select("text", "is_good"), bucket_bits)
    scored_schema = "doc_id bigint, digest binary, is_good boolean, n_ngrams bigint, log_weight double"
    scored_df = settle(
        map_batches(
            texts_df,
            partial(_compute_log_weights, models, bucket_bits, passage_ngrams),
            scored_schema,
        )
    )
    k = _calibrate_sample_size(scored_df) if k is None else k

    uniform = (shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 12) + 0.5) / float(
        1 << 52
    )
    perturbed_df = scored_df.withColumn(
        "sample_key", col("log_weight") - log(-log(uniform))
    )
    ranked_df = number_rows(
        perturbed_df, [desc_nulls_last("sample_key"), *ROW_KEY], "sample_rank"
    )
    is_selected = (col("sample_rank") <= k) & isnotnull("log_weight")
    return ranked_df.select(
        "doc_id",
        "n_ngrams",
        "log_weight",
        "sample_key",
        "sample_rank",
        is_selected.alias("kept"),
        "digest",
    )


def count_ngrams(texts_df: DataFrame, bucket_bits: int) -> NgramModels:
    """Fit both models in one scan of `text` and `is_good`. Each task emits at most one row per bucket."""
    num_buckets = 1 << bucket_bits

    def count_buckets(batches: Batches):
        counts = np.zeros((2, num_buckets), np.int64)
        for batch in slice_batches(batches, "text"):
            row_ids, buckets = _ngram_buckets(batch["text"], bucket_bits)
            counts += np.bincount(
                buckets + num_buckets * _is_good(batch)[row_ids], minlength=counts.size
            ).reshape(counts.shape)
        used_buckets = np.flatnonzero(counts.any(0))
        yield used_buckets, counts.sum(0)[used_buckets], counts[1, used_buckets]

    partial_counts_df = map_batches(
        texts_df, count_buckets, "bucket int, raw bigint, target bigint"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    models = np.zeros((2, num_buckets))
    models[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    return NgramModels(*models)


def _sample_labels(labels: DataFrame, max_labelled: int, seed: int) -> DataFrame:
    valid_df = labels.select(
        col("doc_id").cast("bigint").alias("doc_id"), "quality"
    ).dropna()
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
    # Downsample first so the single task that applies the limit receives only about `max_labelled` rows.
    sampled_df = valid_df.where(uniform < max_labelled / max(valid_df.count(), 1))
    resolved_df = sampled_df.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("is_good")
    )
    return settle(resolved_df.orderBy(uniform, "doc_id").limit(max_labelled))


def _is_good(batch: pa.RecordBatch) -> np.ndarray:
    return batch["is_good"].fill_null(False).to_numpy(zero_copy_only=False)


def _ngram_buckets(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket of each unigram and bigram. Case-sensitive; punctuation runs count as words."""
    words, counts = hash_words(texts, SPLIT_ON_PUNCTUATION)
    row_ids = np.repeat(np.arange(len(counts)), counts)
    is_same_row = row_ids[1:] == row_ids[:-1]
    words[1:][is_same_row & (words[1:] == words[:-1])] = _UNIGRAM_SALT
    ngrams = np.concatenate(
        [words, (words[:-1] * _BIGRAM_MULTIPLIER + words[1:])[is_same_row]]
    )
    return np.concatenate([row_ids, row_ids[1:][is_same_row]]), (
        ngrams >> np.uint64(64 - bucket_bits)
    ).view(np.int64)


def _compute_log_weights(
    models: NgramModels, bucket_bits: int, passage_ngrams: int, batches: Batches
):
    raw_total = models.raw.sum()
    target_total = models.target.sum()
    for batch in slice_batches(batches, "text"):
        row_ids, buckets = _ngram_buckets(batch["text"], bucket_bits)
        sizes = np.bincount(row_ids, minlength=batch.num_rows)
        is_good = _is_good(batch)
        log_weights = np.zeros(batch.num_rows)
        if len(row_ids):
            packed_keys = np.sort((row_ids << bucket_bits) | buckets)
            bounds = run_bounds(packed_keys)
            (row_ids, buckets), term_freqs = np.divmod(
                packed_keys[bounds[:-1]], 1 << bucket_bits
            ), np.diff(bounds)
            # Scale raw counts to the target's size and apply the same smoothing, so the denominators cancel.
            scale = (target_total - sizes * is_good) / np.maximum(raw_total - sizes, 1)
            target_counts = (
                models.target[buckets] - term_freqs * is_good[row_ids] + _PSEUDO_COUNT
            )
            raw_counts = (models.raw[buckets] - term_freqs) * scale[
                row_ids
            ] + _PSEUDO_COUNT
            log_weights = np.bincount(
                row_ids, term_freqs * np.log(target_counts / raw_counts), batch.num_rows
            )
        log_weights *= passage_ngrams / np.maximum(sizes, passage_ngrams)
        yield batch["doc_id"], batch["digest"], batch["is_good"], sizes, pa.array(
            log_weights, mask=sizes == 0
        )


def _calibrate_sample_size(scored_df: DataFrame) -> int:
    """Count the documents above the midpoint of the thresholds that misclassify the fewest labels."""
    # Log weights are bounded by passage length times log corpus size, so the histogram is small enough to collect.
    binned = scored_df.where(isnotnull("log_weight")).groupBy(
        floor("log_weight").alias("step")
    )
    histogram = binned.agg(
        count("*"), count_if(col("is_good")), count_if(~col("is_good"))
    ).collect()
    bins, doc_counts, positives, negatives = (
        np.array(sorted(histogram), np.int64).reshape(-1, 4).T
    )
    if not positives.any() or not negatives.any():
        return int(doc_counts.sum())
    errors = (np.cumsum(positives) - positives) + np.cumsum(negatives[::-1])[::-1]
    best_idx = np.flatnonzero(errors == errors.min())
    threshold = (bins[max(best_idx[0] - 1, 0)] + bins[best_idx[-1]]) / 2
    return int(doc_counts[bins >= threshold].sum())
