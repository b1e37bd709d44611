"""Flatten incoming API pages into staged records, processing each page exactly once.

A ledger of ingested pages is committed atomically with their records. It has one narrow row per
page, so deduplicating a batch against the full history stays cheap, however late a duplicate arrives.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, when, zeroifnull

from gridmart.operators.constraints import TableSpec
from gridmart.runtime import materialize, run_concurrently
from gridmart.schema import API_PAGES
from gridmart.sources.pages import ROUTES, flatten_records, parse_pages
from gridmart.sources.warehouse import Draft
from gridmart.streaming.runner import FILES_PER_BATCH, process_new_files

_PAGE_COLUMNS = {
    "page_id": "bigint",
    "request_id": "bigint",
    "fetched_at": "timestamp_ntz",
}

STAGED_RECORDS = {
    route: TableSpec(
        f"staged_{route.name}",
        {
            **_PAGE_COLUMNS,
            "position": "bigint",
            **dict.fromkeys(route.fields.values(), "string"),
        },
    )
    for route in ROUTES
}
BAD_PAGES = TableSpec("bad_pages", API_PAGES.columns)
PAGE_LEDGER = TableSpec(
    "page_ledger",
    {
        "page_id": "bigint",
        "route": "string",
        "fetch_date": "date",
        "is_good": "boolean",
        "records": "int",
    },
)


def _filter_new_pages(pages: DataFrame, draft: Draft) -> DataFrame:
    """Deduplicate pages and drop those already in the ledger.

    Page IDs follow arrival order, so the range filter skips most ledger files.
    """
    deduplicated_df = pages.dropDuplicates(["page_id"])
    if not draft.has(PAGE_LEDGER):
        return deduplicated_df
    min_page_id, max_page_id = pages.agg(F.min("page_id"), F.max("page_id")).first()
    ingested_df = draft.read(PAGE_LEDGER).where(
        col("page_id").between(min_page_id, max_page_id)
    )
    return deduplicated_df.join(ingested_df.select("page_id"), "page_id", "left_anti")


def _ingest_pages(draft: Draft, pages: DataFrame) -> None:
    parsed_df = parse_pages(
        _filter_new_pages(pages, draft),
        (field for route in ROUTES for field in route.fields),
    )
    is_readable = col("readable")
    new_pages_df = materialize(
        parsed_df.withColumn("body", when(~is_readable, col("body")))
    )
    record_count = zeroifnull(array_size("data"))
    ledger_columns = {
        "fetch_date": col("fetched_at").cast("date"),
        "is_good": is_readable,
        "records": record_count,
    }
    appends = {
        PAGE_LEDGER: new_pages_df.withColumns(ledger_columns),
        BAD_PAGES: new_pages_df.where(~is_readable),
    }
    for route, spec in STAGED_RECORDS.items():
        appends[spec] = flatten_records(
            new_pages_df.where(is_readable & (col("route") == route.name)),
            route,
            *_PAGE_COLUMNS,
        )
    run_concurrently(
        pages.sparkSession,
        {spec: partial(draft.append, spec, df) for spec, df in appends.items()},
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stage records from new pages by route, quarantine bad pages, and return daily ingestion counts per route."""
    ledger_df = process_new_files(
        spark, data_dir, [API_PAGES], _ingest_pages, out_dir, files_per_batch
    ).read(PAGE_LEDGER)
    return ledger_df.groupBy("route", "fetch_date").agg(
        count_if("is_good").alias("good_pages"),
        count_if(~col("is_good")).alias("bad_pages"),
        F.sum("records").alias("record_count"),
    )
