"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each response produces a JSON `metadata` record with its original WARC and HTTP headers, digests, title
and links. Responses with text also produce a `conversion` record containing that text. Both reference the
response by record id, and the metadata record lists the conversion in `WARC-Concurrent-To`. Their ids are
derived from the response, so reruns and task retries produce identical bytes. No shuffle is required.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from gridmart.llm.batches import Batches, map_batches, slice_batches
from gridmart.llm.files import create_output_folder
from gridmart.llm.responses import digest_matches, header_fields, parse_response
from gridmart.llm.scratch import scratch_tables
from gridmart.llm.warc import read_warc, record_header, write_warc

FOLDER = "derivatives"
_SOURCE_SCHEMA = (
    "refers_to string, target_uri string, date string, warc_header string, http_header string, status int,"
    " block_digest string, payload_digest string, digests_match boolean, payload_bytes bigint,"
    " title string, links array<string>, text binary"
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build metadata and conversion records from the `header` and `block` columns returned by `read_warc`.

    Returns `warc_type`, `record_id`, `refers_to`, `target_uri`, the response's `source_payload_digest`,
    `digests_match` (whether its declared digests are valid; null if none can be verified),
    and the new record's `block_digest`, `header` and `block`.

    Non-response records and rows with a null header are skipped, and a null block is treated as empty.
    A response without an id is referenced by its content hash, and missing digests are computed. Duplicate
    responses produce duplicate records. Other columns are ignored, and an empty input produces an empty result.
    """
    block = coalesce("block", lit(b"")).alias("block")
    sanitized_df = records.select(make_valid_utf8("header").alias("header"), block)
    parsed_df = map_batches(
        sanitized_df.where(isnotnull("header")), _parse_responses, _SOURCE_SCHEMA
    )
    metadata_json = to_json(struct(*parsed_df.drop("text").columns)).cast("binary")
    conversion_id = when(isnotnull("text"), _record_id("conversion"))

    def build_record(
        warc_type: str,
        record_id: Column,
        content_type: str,
        concurrent_to: Column,
        block: Column,
    ) -> Column:
        values = (lit(warc_type), record_id, lit(content_type), concurrent_to, block)
        names = ("warc_type", "record_id", "content_type", "concurrent_to", "block")
        return struct(*(value.alias(alias) for value, alias in zip(values, names)))

    record_structs = array(
        build_record(
            "metadata",
            _record_id("metadata"),
            "application/json",
            conversion_id,
            metadata_json,
        ),
        build_record(
            "conversion",
            conversion_id,
            "text/plain; charset=utf-8",
            lit(None).cast("string"),
            col("text"),
        ),
    )
    derived_df = (
        parsed_df.select(
            "refers_to",
            "target_uri",
            "date",
            "payload_digest",
            "digests_match",
            inline(record_structs),
        )
        .where(isnotnull("block"))
        .withColumn("block_digest", concat(lit("sha256:"), sha2("block", 256)))
    )
    fields = {
        "WARC-Type": col("warc_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": coalesce("date", lit("1970-01-01T00:00:00Z")),
        "WARC-Target-URI": col("target_uri"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Concurrent-To": col("concurrent_to"),
        "WARC-Source-Payload-Digest": col("payload_digest"),
        "WARC-Block-Digest": col("block_digest"),
        "Content-Type": col("content_type"),
    }
    return derived_df.select(
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        col("payload_digest").alias("source_payload_digest"),
        "digests_match",
        "block_digest",
        record_header(col("block"), fields).alias("header"),
        "block",
    )


def convert_archives(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Write the derived records for the archives at `path` to a new `derivatives` subfolder of `out_dir`.

    Metadata goes to `.wat.gz` files and text to `.wet.gz` files. Returns `file` and `records` for each file.
    """
    folder = create_output_folder(spark, out_dir, FOLDER)
    with scratch_tables(spark) as store:
        derived_df = store(
            build_derivatives(read_warc(spark, path)).select(
                "warc_type", "header", "block"
            )
        )
        wat_files_df = write_warc(
            derived_df.where(col("warc_type") == "metadata"), folder, "wat"
        )
        return wat_files_df.unionByName(
            write_warc(
                derived_df.where(col("warc_type") == "conversion"), folder, "wet"
            )
        )


def uuid_from_name(name: Column) -> Column:
    """Return a deterministic record id: a version 8 UUID built from the SHA-256 of `name`."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _record_id(warc_type: str) -> Column:
    return uuid_from_name(concat_ws(" ", lit(warc_type), "refers_to", "block_digest"))


def _sha256(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _parse_responses(batches: Batches):
    for batch in slice_batches(batches, "block", size=1 << 21):
        rows = []
        for header, block in zip(*batch.to_pydict().values()):
            fields = header_fields(header)
            if fields.get("warc-type", "").lower() != "response":
                continue
            response = parse_response(block, fields.get("content-type", ""))
            block_digest = fields.get("warc-block-digest")
            payload_digest = fields.get("warc-payload-digest")
            # WARC writers differ on whether the payload digest includes HTTP chunk sizes, so accept either form.
            raw_payload = block.partition(b"\r\n\r\n")[2]
            checks = {
                digest_matches(block_digest, block),
                digest_matches(payload_digest, response.payload, raw_payload),
            }
            rows.append(
                (
                    fields.get("warc-record-id")
                    or f"<urn:{_sha256(header.encode() + block)}>",
                    fields.get("warc-target-uri"),
                    fields.get("warc-date"),
                    header,
                    response.http_header,
                    response.status,
                    block_digest or _sha256(block),
                    payload_digest or _sha256(response.payload),
                    None if checks == {None} else False not in checks,
                    len(response.payload),
                    response.title,
                    response.links,
                    response.text,
                )
            )
        if rows:
            yield list(zip(*rows))
