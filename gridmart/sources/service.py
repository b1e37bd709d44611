"""Fetch pages from the live electricity API, making the HTTP calls on executors.

The first page of each request reports the total record count, so the remaining pages can be fetched
in parallel. Calls run in checkpointed batches of bounded size, so losing an executor repeats only its
share of one batch, and downstream steps never call the API again.
"""

import os
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    least,
    lit,
    max_by,
    row_number,
    url_encode,
    when,
    zeroifnull,
)

from gridmart.functions.periods import Calendar, utc_now
from gridmart.model import FUELS, SECTORS
from gridmart.operators.dedup import keep_first
from gridmart.operators.ordering import number_rows
from gridmart.operators.reshape import rows_of, union_by_name
from gridmart.runtime import materialize
from gridmart.schema import API_PAGES, REQUEST_FIELDS
from gridmart.sources.pages import (
    HTTP_OK,
    COMPLETE_OUTCOMES,
    audit_requests,
    explode_page_steps,
    parse_pages,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_VARIABLE = "GRIDMART_SERVICE_URL"
KEY_VARIABLE = "GRIDMART_SERVICE_KEY"

PAGE_LENGTH = 5000
MAX_ATTEMPTS = 3

# Transient failures worth retrying: no response, rate limiting and server errors.
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
# Maximum pages fetched per request before checking the responses, since the reported total may be wrong.
_MAX_PREFETCH_PAGES = 1000


class ServiceError(RuntimeError):
    """Raised when the API is not configured, a call fails, or a request is incomplete."""


@dataclass(frozen=True)
class Dataset:
    """Query definition for one API route: its path, measures, and area and member facets."""

    route: str
    path: str
    measures: Sequence[str]
    area_facet: str
    member_facet: str
    members: Sequence[str]

    def query(self, calendar: Calendar) -> str:
        """Build the request path and query string, leaving the area value for the caller to append.

        Pages fetched in parallel are only consistent under a total ordering, so records are sorted
        by their full key.
        """
        parameters = [
            ("frequency", "monthly"),
            ("start", calendar.first),
            ("end", calendar.last),
        ]
        parameters += [
            (f"data[{index}]", measure) for index, measure in enumerate(self.measures)
        ]
        for index, name in enumerate(
            dict.fromkeys(["period", "sectorid", self.member_facet])
        ):
            parameters += [
                (f"sort[{index}][column]", name),
                (f"sort[{index}][direction]", "asc"),
            ]
        parameters += [
            (f"facets[{self.member_facet}][]", member) for member in self.members
        ]
        return f"{self.path}?{urlencode([*parameters, (f'facets[{self.area_facet}][]', '')])}"


# The API routes, measures, facets and member codes loaded into the warehouse.
DATASETS = (
    Dataset(
        route="retail",
        path="electricity/retail-sales/data",
        measures=("sales", "price", "revenue"),
        area_facet="stateid",
        member_facet="sectorid",
        members=tuple(SECTORS),
    ),
    Dataset(
        route="generation",
        path="electricity/electric-power-operational-data/data",
        measures=("generation",),
        area_facet="location",
        member_facet="fueltypeid",
        members=tuple(code for code, *_, is_core in FUELS if is_core),
    ),
)


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the response status and body, both None if there is no response. Errors never expose the API key."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Service:
    """API client with connection, concurrency and retry settings. At most `connections` calls run at a time."""

    url: str
    key: str = field(repr=False)
    page_length: int = PAGE_LENGTH
    connections: int = 8
    wave_calls: int = 20_000
    timeout: float = 30.0
    attempts: int = MAX_ATTEMPTS
    first_pause: float = 2.0
    transport: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def __post_init__(self) -> None:
        if not self.url or not self.key:
            raise ServiceError(
                f"the service needs an address and a key; set {URL_VARIABLE} and {KEY_VARIABLE}"
            )

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] | None = None
    ) -> "Service":
        """Create a client from the URL and API key environment variables."""
        environment = os.environ if environment is None else environment
        return cls(environment.get(URL_VARIABLE, ""), environment.get(KEY_VARIABLE, ""))

    def page(self, query: str, offset: int) -> str:
        """Fetch the body of one page, retrying transient failures with exponential backoff."""
        page_parameters = urlencode(
            {"offset": offset, "length": self.page_length, "api_key": self.key}
        )
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            status, body = self.transport(
                f"{self.url.rstrip('/')}/{query}&{page_parameters}", self.timeout
            )
            if status not in _RETRYABLE_STATUSES:
                break
        if status != HTTP_OK:
            raise ServiceError(f"status {status} at offset {offset} of {query}")
        # Redact the API key: responses may echo the request parameters, and bodies are stored.
        return body.replace(f'"{self.key}"', '"redacted"')


def _call_service(service: Service, calls: DataFrame) -> DataFrame:
    """Fetch the page for each row, adding `http_status`, `body` and `fetched_at`.

    `calls` must have `query`, `page_offset` and consecutive `page_id` values.
    """

    def fetch_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for index, page in enumerate(record_batch.to_pylist()):
                body = pa.array(
                    [service.page(page["query"], page["page_offset"])], pa.string()
                )
                fetched_at = pa.array(
                    [datetime.now(timezone.utc).replace(tzinfo=None)],
                    pa.timestamp("us"),
                )
                yield record_batch.slice(index, 1).append_column(
                    "body", body
                ).append_column("fetched_at", fetched_at)

    schema = f"{calls.schema.toDDL()}, body string, fetched_at timestamp_ntz"
    min_page_id, max_page_id = calls.agg(
        zeroifnull(F.min("page_id")), zeroifnull(F.max("page_id"))
    ).first()
    fetched_batches = []
    for start in range(min_page_id, max_page_id + 1, service.wave_calls):
        call_batch = calls.where(
            col("page_id").between(start, start + service.wave_calls - 1)
        )
        fetched_batches.append(
            materialize(
                call_batch.repartition(service.connections, "page_id").mapInArrow(
                    fetch_partition, schema
                )
            )
        )
    return union_by_name(fetched_batches).withColumn("http_status", lit(HTTP_OK))


def paginate_requests(
    requests: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    page_length: int,
    first_id: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Fetch every page of each request. Return the pages in the `API_PAGES` schema and the request audit.

    `fetch` takes request rows with a `page_offset`, adds `http_status`, `body` and `fetched_at`, and must
    materialize its result. After the first page, a request with missing pages fetches as many as its
    reported total implies, or one more if short pages left records outstanding.
    """
    fetched_batches, parsed_batches = [], []
    pending_calls = requests.withColumn("page_offset", lit(0))
    while True:
        pages = fetch(
            number_rows(
                pending_calls, ["request_id", "page_offset"], "page_id", first_id
            )
        )
        fetched_batches.append(
            API_PAGES.conform(pages.withColumn("page_length", lit(page_length)))
        )
        parsed_batches.append(
            materialize(parse_pages(fetched_batches[-1]).drop("body"))
        )
        first_id += parsed_batches[-1].count()
        audit = materialize(audit_requests(union_by_name(parsed_batches)))
        incomplete_requests = audit.where(col("outcome") == "missing_page").select(
            "request_id", "stop_offset", "records_read"
        )
        if incomplete_requests.isEmpty():
            return union_by_name(fetched_batches), audit
        totals = (
            union_by_name(parsed_batches)
            .groupBy("request_id")
            .agg(max_by("total", "page_offset").alias("total"))
        )
        prefetch_count = ceil(
            least(
                (col("total") - col("records_read")) / page_length,
                lit(_MAX_PREFETCH_PAGES),
            )
        )
        next_pages = explode_page_steps(
            incomplete_requests.join(totals, "request_id").withColumn(
                "pages", prefetch_count
            ),
            "pages",
        )
        offset = (
            (col("stop_offset") + col("step") * page_length)
            .cast("int")
            .alias("page_offset")
        )
        pending_calls = requests.join(
            next_pages.select("request_id", offset), "request_id"
        )


def fetch_pages(
    areas: DataFrame,
    service: Service,
    calendar: Calendar,
    datasets: Sequence[Dataset] = DATASETS,
    first_id: int = 1,
) -> DataFrame:
    """Make one request per `area` and dataset, and return all pages in the `API_PAGES` schema.

    Request and page ids start at `first_id`. Raises `ServiceError` if any request is incomplete.
    """
    requests = areas.select(
        rows_of(
            {
                "route": lit(dataset.route),
                "query": concat(lit(dataset.query(calendar)), url_encode("area")),
            }
            for dataset in datasets
        )
    )
    numbered_requests = number_rows(requests, ["query"], "request_id", first_id)
    pages, audit = paginate_requests(
        numbered_requests,
        partial(_call_service, service),
        service.page_length,
        first_id,
    )
    if failure := audit.where(~col("outcome").isin(*COMPLETE_OUTCOMES)).first():
        raise ServiceError(
            f"request {failure.request_id} ended with {failure.outcome} at offset {failure.stop_offset}"
        )
    return pages


def replay_pages(
    requests: DataFrame,
    responses: DataFrame,
    page_length: int = PAGE_LENGTH,
    max_attempts: int = MAX_ATTEMPTS,
) -> tuple[DataFrame, DataFrame]:
    """Run `paginate_requests` against recorded responses, replayed for each call in recorded order.

    A call stops at its first non-retryable response or after `max_attempts`. A call with no recorded
    response gets a null status and body.
    """
    call_key = [*REQUEST_FIELDS, "page_offset"]
    status = col("http_status")
    numbered_responses = responses.withColumn(
        "try", row_number().over(Window.partitionBy(*call_key).orderBy("reply_id"))
    )
    is_retryable = status.isNull() | status.isin(*filter(None, _RETRYABLE_STATUSES))
    priority = when(is_retryable, 2 * max_attempts + 1 - col("try")).otherwise(
        col("try")
    )
    final_responses = materialize(
        keep_first(
            numbered_responses.where(col("try") <= max_attempts), call_key, [priority]
        )
    )

    def replay_calls(calls: DataFrame) -> DataFrame:
        return materialize(
            calls.join(final_responses.hint("merge"), call_key, "left").withColumn(
                "fetched_at", utc_now()
            )
        )

    return paginate_requests(requests, replay_calls, page_length)
