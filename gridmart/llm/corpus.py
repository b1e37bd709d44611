"""Shared helpers for keying document tables and applying operator results back to the input rows.

A document has a `doc_id` and a `text`. Null text is treated as empty. Results identify a row by its id
and text digest, so null and duplicate ids need no special handling; rows that match on both are
interchangeable. Other columns are ignored, regardless of their names. Text is never truncated,
and an empty input produces an empty result with the usual schema.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from gridmart.llm.scratch import settle
from gridmart.operators.joins import attach_summary
from gridmart.operators.ordering import number_rows

ROW_KEY = ("doc_id", "digest")
# Bloom filter size in 64-bit words. Gives a 1% false positive rate at two million keys.
FILTER_WORDS = 1 << 19
_BITS_PER_KEY = 4


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def compute_digest(value: Column) -> Column:
    """Return the first 16 bytes of the value's SHA-256 hash."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key() -> list[Column]:
    """Return the expressions that compute the `ROW_KEY` columns from a document table."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        compute_digest(coalesce("text", lit(""))).alias("digest"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `digest` and sanitized `text` for every row."""
    return docs.select(*row_key(), sanitize_utf8().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `digest` and a `row` struct that nests all input columns to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


class KeyBloomFilter:
    """Bloom filter on a table's `ROW_KEY` values, used to drop non-matching texts before a join shuffles them.

    The filter has at most `FILTER_WORDS` rows, so it can be broadcast regardless of key count. More keys
    only raise the false positive rate; the subsequent join remains exact.
    """

    def __init__(self, keyed_df: DataFrame):
        self._words = (
            self._hashed(keyed_df).groupBy("_word").agg(bit_or("_mask").alias("_bits"))
        )

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives. Equal keys get the same result."""
        return (
            self._tested(rows)
            .where(expr("(_bits & _mask) = _mask"))
            .select(*rows.columns)
        )

    def misses(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `hits` excludes."""
        return (
            self._tested(rows)
            .where(~expr("(_bits & _mask) <=> _mask"))
            .select(*rows.columns)
        )

    def _tested(self, rows: DataFrame) -> DataFrame:
        return self._hashed(rows).join(broadcast(self._words), "_word", "left")

    @staticmethod
    def _hashed(keyed_df: DataFrame) -> DataFrame:
        bits = (
            expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
            for i in range(_BITS_PER_KEY)
        )
        word_index = shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % FILTER_WORDS
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return keyed_df.withColumn("_hash", xxhash64(*ROW_KEY)).withColumns(
            {"_word": word_index, "_mask": mask}
        )


def repeat_rows(
    docs: DataFrame, decisions: DataFrame, copies: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Replicate rows of `docs` according to the `copies` aggregate over their `decisions`; zero drops a row.

    `decisions` has one row per input row, and includes the `by` columns if the decision depends on more than
    id and text. Copies are distributed evenly across rows with the same key, without co-locating them. Rows
    that are kept once or dropped are filtered map-side, so the join handles few rows besides the replicated ones.
    """
    join_keys = [*ROW_KEY, *by]
    keyed_df = keyed_rows(docs).withColumns({name: col("row")[name] for name in by})
    agg_exprs = zeroifnull(copies.cast("bigint")).alias("copies"), count("*").alias(
        "alike"
    )
    counts_df = settle(decisions.groupBy(*join_keys).agg(*agg_exprs))
    changed_filter = KeyBloomFilter(counts_df.where(col("copies") != col("alike")))

    def join_group_rows(groups_df: DataFrame) -> DataFrame:
        return attach_summary(
            KeyBloomFilter(groups_df).hits(keyed_df), groups_df, join_keys, "alike"
        )

    retained_df = counts_df.where(col("copies") > 0)
    is_divisible = col("copies") % col("alike") == 0
    assigned_df = join_group_rows(
        changed_filter.hits(retained_df.where(is_divisible))
    ).withColumn("turn", lit(0))
    if not retained_df.where(~is_divisible).isEmpty():
        # Rows with the same key get consecutive row numbers, so each is distinct modulo the group size.
        uneven_df = join_group_rows(retained_df.where(~is_divisible))
        assigned_df = assigned_df.unionByName(
            number_rows(
                settle(uneven_df), [*join_keys, xxhash64(to_json("row"))], "turn"
            )
        )
    copies_per_row = expr("int((copies + turn % alike) div alike)")
    replicated_df = assigned_df.select(
        "row", explode(array_repeat(lit(0), copies_per_row))
    )
    return (
        changed_filter.misses(keyed_df)
        .select("row.*")
        .union(replicated_df.select("row.*"))
    )
