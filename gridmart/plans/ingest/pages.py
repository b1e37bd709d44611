"""Fetch, audit and stage paginated responses from the electricity API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridmart.functions.periods import Calendar
from gridmart.functions.text import as_number
from gridmart.model import CALENDAR
from gridmart.runtime import BackgroundActions
from gridmart.schema import API_PAGES, ECONOMIES, SERVICE_REPLIES, SERVICE_REQUESTS
from gridmart.sources.csv_zone import stage_extract
from gridmart.sources.pages import (
    GENERATION,
    RETAIL,
    Route,
    audit_requests,
    parse_pages,
    read_complete_requests,
)
from gridmart.sources.service import Service, fetch_pages, replay_pages
from gridmart.sources.tables import overwrite_table, read_table
from gridmart.sources.zones import claim_zone

# Sort keys that define the ingestion order of staged page records.
PAGE_ORDER = ("request_id", "position")


def stage_pages(
    pages: DataFrame,
    route: Route,
    staging_dir: str,
    exports: BackgroundActions | None = None,
) -> DataFrame:
    """Stage the records from a route's complete requests in `<staging_dir>/<route>` and return them.

    Incomplete requests are skipped, since a partial extract would overwrite entire months. They are
    reported in `<staging_dir>/failed_<route>_requests` with their resume offsets.
    """
    records, failed_requests = read_complete_requests(pages, route)
    return stage_extract(
        records,
        f"{staging_dir}/{route.name}",
        rejects=failed_requests,
        rejects_folder=f"{staging_dir}/failed_{route.name}_requests",
        what=f"{route.name} requests failed and gave no records",
        exports=exports,
    )


def fetch_service_pages(
    spark: SparkSession,
    data_dir: str,
    service: Service | None = None,
    calendar: Calendar = CALENDAR,
    first_id: int = 1,
) -> DataFrame:
    """Fetch paginated retail and generation data from the live API for every configured economy.

    Rows match the `api_pages` schema, with IDs starting at `first_id`. If `service` is omitted, the URL and API
    key come from the environment. A missing key, a rejected call or an incomplete request fails the job.
    """
    areas = read_table(spark, data_dir, ECONOMIES).select(
        col("country_code").alias("area")
    )
    return fetch_pages(
        areas, service or Service.from_environment(), calendar, first_id=first_id
    )


def replay_service_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay `service_requests` against recorded API responses to rerun an extract offline.

    Pagination and retries match the live fetch. Pages are written to the `api_pages` table under
    `<out_dir>/replayed`. Returns each request with its outcome, since recordings may include failures.
    """
    requests = read_table(spark, data_dir, SERVICE_REQUESTS)
    pages, audit = replay_pages(requests, read_table(spark, data_dir, SERVICE_REPLIES))
    overwrite_table(pages, claim_zone(spark, out_dir, "replayed"), API_PAGES)
    return requests.join(audit.drop("route", "page_length"), "request_id")


def audit_paged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed request is complete and, if not, its resume offset."""
    return audit_requests(parse_pages(read_table(spark, data_dir, API_PAGES))).drop(
        "page_length"
    )


def extract_retail_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage retail records from complete requests and return their keys and numeric measures."""
    staged = stage_pages(
        read_table(spark, data_dir, API_PAGES),
        RETAIL,
        claim_zone(spark, out_dir, "staging"),
    )
    measures = (as_number(name).alias(name) for name in ("sales", "price", "revenue"))
    return staged.select(
        *PAGE_ORDER, "period", "stateid", "sectorid", "sector_name", *measures
    )


def extract_generation_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage generation records from complete requests and return their keys and numeric measure."""
    staged = stage_pages(
        read_table(spark, data_dir, API_PAGES),
        GENERATION,
        claim_zone(spark, out_dir, "staging"),
    )
    measure = as_number("generation").alias("generation")
    return staged.select(
        *PAGE_ORDER,
        "period",
        "location",
        "sectorid",
        "fueltypeid",
        measure,
        "generation_units",
    )
