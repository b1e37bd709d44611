"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except
the last return documents with the same columns as their input. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    length,
    lit,
    octet_length,
    regexp_count,
)

from gridmart.llm.corpus import read_corpus_table, repeat_rows
from gridmart.llm.importance import resample_by_importance
from gridmart.llm.jaccard_forest import link_similar_texts
from gridmart.llm.jobs import place_documents
from gridmart.llm.mixing import mix_sources
from gridmart.llm.suffix_dedup import remove_repeats
from gridmart.runtime import build_session, resolve_output_folder

# A repeated span counts as a passage if it meets the word or byte threshold. The search uses a lower
# byte threshold so that it also finds spans of fifty short words.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 400
SEARCHED_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards documents labelled high quality, and drop texts with no words."""
    decisions = resample_by_importance(docs, read_corpus_table(spark, sf_dir, "labels"))
    return repeat_rows(docs, decisions, count_if("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, even if ids are null or duplicated.

    Texts with no words are not clustered.
    """
    is_representative = col("kept") & (col("digest") == col("component_digest"))
    return repeat_rows(docs, link_similar_texts(docs), bool_or(is_representative))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left empty as a result."""

    def is_passage(span: Column) -> Column:
        return (octet_length(span) >= PASSAGE_BYTES) | (
            regexp_count(span, lit(r"\S+")) >= PASSAGE_WORDS
        )

    deduped_df = remove_repeats(docs, SEARCHED_BYTES, only_if=is_passage)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights. Copies keep the original id."""
    return repeat_rows(docs, mix_sources(docs), F.sum("copies"), by=["source"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicate rows, into 1,024-token sequences."""
    return place_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage's output as a new Parquet table in `out_dir`."""
    output_root = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
