"""Job entry points that run the corpus operators on an input folder with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from gridmart.llm.corpus import read_corpus_table
from gridmart.llm.importance import resample_by_importance
from gridmart.llm.jaccard_forest import link_similar_texts
from gridmart.llm.lattice_dedup import link_embeddings
from gridmart.llm.links import DIGEST_COLUMNS
from gridmart.llm.mixing import mix_sources
from gridmart.llm.packing import chunk_documents, pack_pieces
from gridmart.llm.suffix_dedup import cut_repeats
from gridmart.llm.tokens import Vocabulary
from gridmart.llm.training_order import write_training_order

PACKING_END_ID = 2
REPORTED_PASSAGE_WORDS = 51


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label at a cosine similarity of 0.93 or more, and flag one per group to keep."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to the positively labelled documents, and flag those to keep."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_importance(docs, labels).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute copies per document so that sources split the corpus word count by weights cycling through 1, 2, 3."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents")).drop("digest")


def training_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled sequences of 1,024 tokens, and return the location of each sequence."""
    return write_training_order(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary(spark), out_dir
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return link_similar_texts(read_corpus_table(spark, data_dir, "documents")).drop(
        *DIGEST_COLUMNS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicated 400-byte substrings, their spans, and a digest of the remaining text.

    Duplicated passages of over fifty words are often too short to be removed, so the number of words in all
    such passages is also reported.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = cut_repeats(docs, min_words=REPORTED_PASSAGE_WORDS)
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
        "n_repeated_words",
    )


def place_documents(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence, with a checksum of its token ids."""
    vocabulary = Vocabulary(
        docs.sparkSession, end_id=PACKING_END_ID, match_special=True
    )
    return pack_pieces(
        chunk_documents(docs, vocabulary)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into sequences of 1,024 tokens, splitting only documents that exceed that length."""
    return place_documents(read_corpus_table(spark, data_dir, "documents"))
