"""Remove long duplicate substrings with a suffix array built by prefix-free parsing (Boucher et al., 2019).

A rolling hash selects short trigger strings, and texts are split into phrases that extend from one
trigger through the next. The distinct phrases form the dictionary, and their sequence is the parse. A
corpus suffix is a phrase suffix followed by a parse suffix, so the two small suffix arrays combine
into the suffix order of the corpus, in which equal substrings are adjacent.

Only the first `min_bytes` of a suffix, its window, determine whether it repeats. This keeps all steps local:

1. Parse the texts and deduplicate exact copies.
2. Prune windows that contain a phrase occurring only once, since they cannot repeat.
3. Encode the remaining windows as frames: a parse suffix truncated to the window, plus the bytes of
   the preceding and following phrases. Sorting the frames in Spark gives the suffix array of the parse.
4. For each slice of that array, build the suffix array of the preceding dictionary phrases, merge the
   two into corpus suffix order, and compare adjacent windows.
5. A run of equal parse suffixes can be arbitrarily long and cross slice boundaries. Emit the distinct
   windows of such runs once per slice, then aggregate to find those that occur in multiple slices.

Phrases are identified by 64-bit hashes, and the windows in the last step by 128-bit hashes. Repeated word
sequences are found with the same steps, after encoding each word as a 32-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from gridmart.llm.batches import (
    Batches,
    expand_counts,
    flatten_bytes,
    list_column,
    map_batches,
    mix64,
    run_bounds,
    slice_batches,
)
from gridmart.llm.corpus import ROW_KEY, keyed_rows, row_key
from gridmart.llm.links import deduplicate_by_digest, deduplicate_node_rows
from gridmart.llm.scratch import scratch_tables, settle
from gridmart.llm.words import SPLIT_ON_WHITESPACE, hash_words
from gridmart.operators.joins import attach_summary, join_groups

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_SCAN_BYTES = 1 << 18
_WORD_BYTES = 4
_FRAME_WINDOWS = 4096
_FRAMES_PER_BATCH = 10_000
_FRAME_SCHEMA = "node bigint, copies bigint, start bigint, windows int, before binary, phrases binary, after binary"
_MATCH_SCHEMA = "node bigint, start bigint, end bigint, window binary"


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint32(15))) * np.uint32(0x9E3779B1) + right


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases short enough that every `min_bytes` window contains one, except in periodic text.

    A string of `trigger_bytes` is a trigger if its rolling hash has a strict minimum at the first or last
    position. This depends only on the string itself, which makes the phrase suffixes prefix-free.
    Unlike a modulo test, it also bounds the distance between triggers.
    """

    min_bytes: int

    @property
    def hash_bytes(self) -> int:
        return min(16, self.min_bytes // 8 + 1)

    @property
    def reach(self) -> int:
        return max(1, (self.min_bytes - self.hash_bytes + 1) // 3)

    @property
    def trigger_bytes(self) -> int:
        return self.reach + self.hash_bytes

    def rolling_hashes(self, text: bytes) -> np.ndarray:
        """Return the hash of the `hash_bytes` bytes starting at each position."""
        return _sliding_reduce(
            _BYTE_HASHES.take(np.frombuffer(text, np.uint8)),
            self.hash_bytes,
            _chain_hashes,
        )

    def triggers(self, text: bytes) -> np.ndarray:
        """Return the start offset of each trigger."""
        offsets = [np.empty(0, np.int64)]
        reach = self.reach
        width = self.trigger_bytes
        for start in range(0, len(text) - width + 1, _SCAN_BYTES):
            hashes = self.rolling_hashes(text[start : start + _SCAN_BYTES + width - 1])
            minima = _sliding_reduce(hashes, reach, np.minimum)
            offsets.append(
                start
                + np.flatnonzero(
                    (hashes[:-reach] < minima[1:]) | (hashes[reach:] < minima[:-1])
                )
            )
        return np.concatenate(offsets)

    def phrases(self, text: bytes, triggers: np.ndarray) -> np.ndarray:
        """Return the parse: the hash of each phrase from one trigger through the next."""
        width = self.trigger_bytes
        hashes = [
            xxh3_64_intdigest(text[start : end + width])
            for start, end in pairwise(triggers.tolist())
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    def has_gaps(self, text: bytes, triggers: np.ndarray) -> bool:
        """Return whether any window lacks a complete phrase, and so may repeat even if no phrase does."""
        sentinel = len(text) + 1 - self.trigger_bytes
        offsets = np.concatenate([[-1], triggers, [sentinel, sentinel]])
        return bool(
            (offsets[2:] - offsets[:-2]).max() + self.trigger_bytes - 1 > self.min_bytes
        )

    def frames(
        self, text: bytes, unique_indices: np.ndarray
    ) -> Iterator[tuple[int, int, bytes, bytes, bytes]]:
        """Yield a frame for each run of windows with the same triggers and none of the phrases at `unique_indices`.

        A frame holds the first window's offset, the window count, the bytes before the first trigger,
        the hashes of the complete phrases, and the bytes after the last trigger. Windows with one trigger
        are keyed by its hash. Windows inside a single phrase are keyed by their minimum rolling hash, which
        cannot change without a trigger, and store all their bytes in the `before` field.
        """
        width = self.trigger_bytes
        last_start = len(text) - self.min_bytes
        triggers = self.triggers(text)
        exit_offsets = triggers + 1
        entry_offsets = triggers + width - self.min_bytes
        bounds = np.concatenate(
            [np.arange(0, last_start + 1, _FRAME_WINDOWS), exit_offsets, entry_offsets]
        )
        starts = np.unique(bounds[(bounds >= 0) & (bounds <= last_start)])
        first = triggers.searchsorted(starts)
        stop = triggers.searchsorted(starts + self.min_bytes - width, "right")
        may_repeat = unique_indices.searchsorted(
            stop - 1
        ) <= unique_indices.searchsorted(first)
        if not may_repeat.any():
            return
        parse = self.phrases(text, triggers).tobytes()
        trigger_offsets = triggers.tolist()
        counts = np.diff(starts, append=last_start + 1)
        for start, n_windows, low, high in zip(
            *(arr[may_repeat].tolist() for arr in (starts, counts, first, stop))
        ):
            end = start + n_windows - 1 + self.min_bytes
            if high <= low:
                min_hash = self.rolling_hashes(text[start : start + width]).min()
                yield start, n_windows, text[start:end], min_hash.tobytes(), b""
                continue
            phrases_start = trigger_offsets[low]
            phrases_end = trigger_offsets[high - 1] + width
            phrases = parse[8 * low : 8 * (high - 1)] or xxh3_128_digest(
                text[phrases_start:phrases_end]
            )
            yield start, n_windows, text[start:phrases_start], phrases, text[
                phrases_end:end
            ]


def find_repeats(
    docs: DataFrame, min_bytes: int = 400, symbol_bytes: int = 1
) -> DataFrame:
    """Return `doc_id`, `digest` and sorted `spans` (`start`, `end`) for documents with repeated bytes.

    A byte of UTF-8 text is repeated if it lies in a substring of `min_bytes` that also occurs elsewhere,
    in the same row or another. Spans are maximal and cover every occurrence, including the first.
    For multi-byte symbols, only substrings aligned to a multiple of `symbol_bytes` are compared.
    """
    if min_bytes < 2:
        raise ValueError("a repeat must have at least 2 bytes")
    parser = PhraseParser(min_bytes)
    texts = docs.select(*row_key(), _utf8(col("text")).alias("text")).where(
        length("text") >= min_bytes
    )
    with scratch_tables(docs.sparkSession) as store:
        parsed_schema = "doc_id bigint, digest binary, n_bytes bigint, parse array<bigint>, has_gaps boolean"
        parsed = store(map_batches(texts, partial(_parse_texts, parser), parsed_schema))
        nodes = store(deduplicate_by_digest(parsed, "doc_id", "parse", "has_gaps"))

        occurrences = nodes.select("node", posexplode("parse").alias("place", "phrase"))
        dictionary = occurrences.groupBy("phrase").agg(
            count("*").alias("occurrences"),
            F.min("node").alias("node"),
            F.min("place").alias("place"),
        )
        unique_phrases = dictionary.where(col("occurrences") == 1)
        unique_by_node = unique_phrases.groupBy("node").agg(
            collect_list("place").alias("unique")
        )
        node_stats = nodes.select(
            *ROW_KEY, "node", "copies", "has_gaps", size("parse").alias("n_phrases")
        )
        joined = store(node_stats.join(unique_by_node, "node", "left"))
        unique_indices = coalesce("unique", array())
        candidates = joined.where(
            col("has_gaps") | (size(unique_indices) < col("n_phrases"))
        )
        candidate_texts = join_groups(texts, candidates, ROW_KEY).select(
            "node", "copies", "text", unique_indices.alias("unique")
        )
        frames = store(
            map_batches(
                candidate_texts, partial(_split_into_frames, parser), _FRAME_SCHEMA
            )
        )

        sorted_frames = (
            deduplicate_node_rows(frames)
            .drop("copies")
            .orderBy("phrases", "node", "start")
        )
        matches = store(
            map_batches(
                sorted_frames,
                partial(_compare_neighbours, min_bytes, symbol_bytes),
                _MATCH_SCHEMA,
            )
        )
        local_matches = matches.where(isnull("window"))
        boundary_windows = matches.where(isnotnull("window"))
        shared_windows = (
            boundary_windows.groupBy("window").count().where(col("count") > 1)
        )
        cross_slice_matches = boundary_windows.where(isnotnull("node")).join(
            shared_windows, "window", "left_semi"
        )
        partial_dups = _merge_spans(
            local_matches.unionByName(cross_slice_matches)
        ).join(nodes.where(col("copies") == 1), "node")

        duplicate_digests = nodes.where(col("copies") > 1).select("digest", "copies")
        full_span = array(
            struct(lit(0).cast("bigint").alias("start"), col("n_bytes").alias("end"))
        )
        duplicate_rows = attach_summary(
            parsed.drop("parse", "has_gaps"), duplicate_digests, ["digest"], "copies"
        )
        exact_dups = duplicate_rows.distinct().withColumn("spans", full_span)
        return settle(
            partial_dups.select(*ROW_KEY, "spans").unionByName(
                exact_dups.select(*ROW_KEY, "spans")
            )
        )


def count_repeated_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Return `doc_id`, `digest` and `n_repeated_words` for documents with repeated words.

    A word is repeated if it lies in a sequence of `min_words` that also occurs elsewhere, regardless of
    byte length. Words are split on ASCII whitespace, ignoring its type and amount.
    """
    if min_words < 1:
        raise ValueError("a repeat must have at least 1 word")
    texts = docs.select(*row_key(), _utf8(col("text")).alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        encoded = store(
            map_batches(
                texts, _encode_words, "doc_id bigint, original binary, text binary"
            )
        )
        repeats = find_repeats(encoded, min_words * _WORD_BYTES, _WORD_BYTES)
        span_bytes = aggregate(
            "spans",
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        counts = repeats.select(
            *ROW_KEY,
            (span_bytes / _WORD_BYTES).cast("bigint").alias("n_repeated_words"),
        )
        doc_counts = join_groups(
            encoded.select(*row_key(), "original").distinct(), counts, ROW_KEY
        )
        return settle(
            doc_counts.select(
                "doc_id", col("original").alias("digest"), "n_repeated_words"
            )
        )


def cut_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `spans` from `find_repeats` and the remaining bytes (`kept`) for every row.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate rows count as
    repeats. Long texts are not truncated, other columns are ignored, and empty input gives an empty result.
    If `min_words` is set, append the count from `count_repeated_words`; this does not affect `kept`.
    """
    n_bytes = length("text").cast("bigint")
    remaining = _bytes_outside_spans(col("spans.start"), col("spans.end")).cast(
        "binary"
    )
    df = _with_spans(docs, min_bytes)
    columns = ["doc_id", n_bytes.alias("n_bytes"), "spans", remaining.alias("kept")]
    if min_words is not None:
        df = join_groups(df, count_repeated_words(docs, min_words), ROW_KEY, "left")
        columns.append(zeroifnull("n_repeated_words").alias("n_repeated_words"))
    return df.select(*columns)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    only_if: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove repeated spans from `text`, optionally only those whose text satisfies `only_if`.

    A character is removed if any of its bytes is. Rows left with no text are dropped. Rows without
    repeats, including those with null text, are unchanged.
    """
    df = _with_spans(docs, min_bytes)
    if only_if:
        filtered_spans = F.filter(
            "spans", lambda span: only_if(_slice_bytes(span["start"], span["end"]))
        )
        df = df.withColumn("spans", filtered_spans)
    starts = transform("spans.start", lambda start: _character_boundary(start, -1))
    ends = transform("spans.end", lambda end: _character_boundary(end, 1))
    deduplicated = df.select(
        "row", when(size("spans") > 0, _bytes_outside_spans(starts, ends)).alias("kept")
    )
    row = col("row").withField("text", coalesce("kept", "row.text"))
    return (
        deduplicated.where(~col("kept").eqNullSafe(""))
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    df = join_groups(keyed_rows(docs), find_repeats(docs, min_bytes), ROW_KEY, "left")
    return df.withColumns(
        {"text": _utf8(col("row.text")), "spans": coalesce("spans", array())}
    )


def _slice_bytes(start: Column, end: Column) -> Column:
    """Return a byte range of `text` as a string. The cast preserves the bytes even if they split a character."""
    return substring(
        "text", (start + 1).cast("int"), greatest(end - start, lit(0)).cast("int")
    ).cast("string")


def _bytes_outside_spans(starts: Column, ends: Column) -> Column:
    text_start = lit(0).cast("bigint")
    text_end = length("text").cast("bigint")
    return array_join(
        zip_with(
            array_prepend(ends, text_start),
            array_append(starts, text_end),
            _slice_bytes,
        ),
        "",
    )


def _character_boundary(position: Column, step: int) -> Column:
    """Move `position` in the direction of `step`, skipping up to three UTF-8 continuation bytes."""
    boundary = position + 3 * step
    for distance in (2, 1, 0):
        offset = position + distance * step
        is_continuation = substring("text", (offset + 1).cast("int"), 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(offset)
    return boundary


def suffix_ranks(phrases: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a dictionary's inverse suffix array, built by prefix doubling, and each phrase's offset in it.

    Suffixes end at their phrase boundary, and empty suffixes are included. Suffixes whose first `depth`
    bytes are equal share a rank.
    """
    data, offsets = flatten_bytes(phrases)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(lengths))
    ends = np.repeat(starts + lengths, lengths + 1)
    ranks = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    positions = np.arange(len(ends))
    depth, prefix_len = min(depth, lengths.max()), 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        ranks = ranks * (ranks.max() + 1) + ranks[np.minimum(positions + step, ends)]
        prefix_len = prefix_len + step
        # Defer sorting and renumbering the rank pairs until another doubling could overflow.
        if ranks.max() >= 1 << 31:
            ranks = np.unique(ranks, return_inverse=True)[1]
    return ranks, starts


def _utf8(text: Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _encode_words(batches: Batches):
    for batch in slice_batches(batches, "text"):
        word_hashes, counts = hash_words(batch["text"], SPLIT_ON_WHITESPACE)
        texts = np.split(word_hashes.astype(f"<u{_WORD_BYTES}"), np.cumsum(counts)[:-1])
        yield batch["doc_id"], batch["digest"], [text.tobytes() for text in texts]


def _parse_texts(parser: PhraseParser, batches: Batches):
    for batch in slice_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        triggers = list(map(parser.triggers, texts))
        parses = list(map(parser.phrases, texts, triggers))
        has_gaps = list(map(parser.has_gaps, texts, triggers))
        parse = list_column(np.concatenate(parses), list(map(len, parses)))
        yield batch["doc_id"], batch["digest"], pc.binary_length(
            batch["text"]
        ), parse, has_gaps


def _split_into_frames(parser: PhraseParser, batches: Batches):
    for batch in slice_batches(batches, "text"):
        columns = batch.drop_columns("unique").to_pydict().values()
        frames = (
            (node, copies, *frame)
            for node, copies, text, unique_indices in zip(*columns, batch["unique"])
            for frame in parser.frames(text, np.sort(unique_indices.values.to_numpy()))
        )
        while chunk := list(islice(frames, _FRAMES_PER_BATCH)):
            yield list(zip(*chunk))


def _dense_ranks(column: pa.Array) -> np.ndarray:
    return pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)


def _common_prefix_lengths(
    column: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in bytes, for each pair of rows. Intended for short values."""
    data, offsets = flatten_bytes(column)
    pairs, inverse = np.unique(left * len(column) + right, return_inverse=True)
    left, right = np.divmod(pairs, len(column))
    min_lengths = np.minimum(
        offsets[left + 1] - offsets[left], offsets[right + 1] - offsets[right]
    )
    lcp = np.zeros(len(pairs), np.int64)
    matching = np.flatnonzero(min_lengths)
    while len(matching):
        pos = lcp[matching]
        matching = matching[
            data[offsets[left[matching]] + pos] == data[offsets[right[matching]] + pos]
        ]
        lcp[matching] += 1
        matching = matching[lcp[matching] < min_lengths[matching]]
    return lcp[inverse]


def _sort_windows_by_suffix(
    frames: pa.RecordBatch, frame_idx: np.ndarray, shift: np.ndarray, min_bytes: int
):
    """Return the window indices in suffix order and a mask of windows equal to their predecessor."""
    dictionary = frames["before"].dictionary_encode()
    ranks, starts = suffix_ranks(dictionary.dictionary, min_bytes)
    dictionary_ranks = ranks[starts[dictionary.indices.to_numpy()[frame_idx]] + shift]
    parse_ranks = _dense_ranks(frames["phrases"])[frame_idx]
    order = np.lexsort(
        (_dense_ranks(frames["after"])[frame_idx], parse_ranks, dictionary_ranks)
    )

    ties = np.flatnonzero(
        (np.diff(dictionary_ranks[order]) == 0) & (np.diff(parse_ranks[order]) == 0)
    )
    left, right = order[ties], order[ties + 1]
    tail_lengths = _bytes_after_last_trigger(frames)[frame_idx[right]] + shift[right]
    equals_previous = np.zeros(len(order), bool)
    equals_previous[ties + 1] = (
        _common_prefix_lengths(frames["after"], frame_idx[left], frame_idx[right])
        >= tail_lengths
    )
    return order, equals_previous


def _bytes_after_last_trigger(frames: pa.RecordBatch) -> np.ndarray:
    """Count the bytes after the last trigger in each frame's first window; at most 0 for any triggerless window."""
    return (
        pc.binary_length(frames["after"]).to_numpy() - frames["windows"].to_numpy() + 1
    )


def _compare_neighbours(min_bytes: int, symbol_bytes: int, batches: Batches):
    """Yield the spans repeated within each slice, and the distinct windows of its first and last parse suffix.

    These boundary windows have a null `node` if they are already known to repeat.
    """
    for frames in slice_batches(batches, "before", size=1 << 18):
        skipped = -frames["start"].to_numpy() % symbol_bytes
        frame_idx, symbol_idx = expand_counts(
            (frames["windows"].to_numpy() - skipped + symbol_bytes - 1) // symbol_bytes
        )
        if not len(frame_idx):
            continue
        shift = skipped[frame_idx] + symbol_idx * symbol_bytes
        nodes = frames["node"].to_numpy()[frame_idx]
        starts = frames["start"].to_numpy()[frame_idx] + shift
        order, equals_previous = _sort_windows_by_suffix(
            frames, frame_idx, shift, min_bytes
        )
        is_repeat = np.zeros(len(order), bool)
        is_repeat[order] = equals_previous | np.roll(equals_previous, -1)
        bounds = run_bounds(frame_idx, is_repeat)
        first_idx = bounds[:-1][is_repeat[bounds[:-1]]]
        last_idx = bounds[1:][is_repeat[bounds[:-1]]] - 1
        yield nodes[first_idx], starts[first_idx], starts[
            last_idx
        ] + min_bytes, pa.nulls(len(first_idx))

        parse_ranks = _dense_ranks(frames["phrases"])
        distinct = order[~equals_previous]
        boundary = distinct[
            np.isin(parse_ranks[frame_idx[distinct]], parse_ranks[[0, -1]])
        ]
        digests = _window_digests(
            frames, frame_idx[boundary], shift[boundary], min_bytes
        )
        yield pa.array(nodes[boundary], mask=is_repeat[boundary]), starts[
            boundary
        ], starts[boundary] + min_bytes, digests


def _window_digests(
    frames: pa.RecordBatch, frame_idx: np.ndarray, shift: np.ndarray, min_bytes: int
) -> list[bytes]:
    unique_idx, inverse = np.unique(frame_idx, return_inverse=True)
    before, phrases, after = (
        frames[name].take(unique_idx).to_pylist()
        for name in ("before", "phrases", "after")
    )
    tail_lengths = np.maximum(_bytes_after_last_trigger(frames)[frame_idx] + shift, 0)
    return [
        xxh3_128_digest(
            phrases[row]
            + before[row][offset : offset + min_bytes]
            + after[row][:tail_len],
            seed=tail_len,
        )
        for row, offset, tail_len in zip(
            inverse.tolist(), shift.tolist(), tail_lengths.tolist()
        )
    ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's adjacent or overlapping spans. Assumes that a span that starts later also ends later."""
    window = Window.partitionBy("node").orderBy("start")
    is_run_start = col("start") > lag("end", 1, -1).over(window)
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(window)
    )
    merged = runs.groupBy("node", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("node").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
