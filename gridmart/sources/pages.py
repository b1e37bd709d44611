"""Validate paginated JSON responses from the electricity API and flatten their records.

A client reads a request's pages sequentially; this module processes them in parallel. Each page is
reduced to a few metrics, running totals count the preceding pages and records, and the first page
at which a client would stop determines the request's outcome. Only these summary rows are sorted.
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    transform,
    try_mod,
    when,
    zeroifnull,
)

from gridmart.functions.text import as_number
from gridmart.operators.dedup import keep_last
from gridmart.operators.ordering import RangePartitionedTable
from gridmart.runtime import materialize


@dataclass(frozen=True, eq=False)
class Route:
    """An API route serving one record type. `fields` maps its JSON fields to staging columns."""

    name: str
    fields: Mapping[str, str]


RETAIL = Route(
    "retail",
    {
        "period": "period",
        "stateid": "stateid",
        "stateDescription": "state_description",
        "sectorid": "sectorid",
        "sectorName": "sector_name",
        "sales": "sales",
        "price": "price",
        "revenue": "revenue",
        "sales-units": "sales_units",
        "price-units": "price_units",
        "revenue-units": "revenue_units",
    },
)
GENERATION = Route(
    "generation",
    {
        "period": "period",
        "location": "location",
        "stateDescription": "state_description",
        "sectorid": "sectorid",
        "sectorDescription": "sector_description",
        "fueltypeid": "fueltypeid",
        "fuelTypeDescription": "fuel_type_description",
        "generation": "generation",
        "generation-units": "generation_units",
    },
)
ROUTES = (RETAIL, GENERATION)

HTTP_OK = 200
# Outcomes of a fully read request; a request with any other outcome must be resumed.
COMPLETE_OUTCOMES = ("complete", "empty_page")

_PAGES_PER_BLOCK = 10_000
# By default Spark's parser accepts single quotes and non-numeric numbers, which RFC 8259 forbids.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Randomized so that it cannot collide with a key in a response body.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def _parse_with_sentinel(response_type: str) -> Column:
    """Parse `body` as strict JSON, wrapped in an array and followed by a sentinel.

    The parser stops after the first value and would ignore trailing content. The sentinel is the
    second and last element only if the body is exactly one JSON value.
    """
    wrapped_body = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        "body",
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    schema = f"{_SENTINEL_FIELD} array<struct<response: {response_type}, {_SENTINEL_FIELD}: boolean>>, misfit string"
    return from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)


def _has_valid_sentinel(parsed: Column) -> Column:
    return (array_size(parsed[_SENTINEL_FIELD]) == 2) & get(parsed[_SENTINEL_FIELD], 1)[
        _SENTINEL_FIELD
    ]


def _parse_fallback(record_type: str) -> Column:
    """Parse a response that did not match the schema one level at a time; return null if it is unreadable.

    A non-object element of `data` becomes a record with no fields. A `data` value that is neither an array
    nor empty makes the body unreadable, since treating it as "no records" would mark the request complete.
    """

    def parse_response(parsed: Column) -> Column:
        response = from_json(
            get(parsed[_SENTINEL_FIELD], 0)["response"], "total string, data string"
        )
        data = coalesce(response["data"], lit(""))
        elements = when(data.startswith("["), from_json(data, "array<string>"))
        records = transform(elements, lambda element: from_json(element, record_type))
        is_readable = _has_valid_sentinel(parsed) & (
            elements.isNotNull() | data.rlike(r"\A(\{\s*\})?\z")
        )
        return when(
            is_readable, struct(response["total"].alias("total"), records.alias("data"))
        )

    return transform(array(_parse_with_sentinel("string")), parse_response)[0]


def parse_pages(pages: DataFrame, fields: Iterable[str] = ("period",)) -> DataFrame:
    """Parse each body, adding `readable`, the reported `total` and the `data` records.

    Record `fields` are read as strings, whether quoted or not. A page is readable if its status is 200 and
    its body is a single strict JSON object, with no truncation or trailing content. The same parse
    validates the body and extracts the records.
    """
    record_type = (
        "struct<"
        + ", ".join(f"`{name}`: string" for name in dict.fromkeys(fields))
        + ">"
    )
    should_parse = col("http_status").eqNullSafe(HTTP_OK) & col("body").rlike(
        r"\A\s*\{"
    )
    parsed = col("_parsed")
    response = get(col("_parsed")[_SENTINEL_FIELD], 0)["response"]
    fast_path_response = when(
        _has_valid_sentinel(parsed),
        struct(response["total"].alias("total"), response["data"].alias("data")),
    )
    temp_columns = {
        "_parsed": _parse_with_sentinel(
            f"struct<total: string, data: array<{record_type}>>"
        ),
        "_response": when(parsed["misfit"].isNull(), fast_path_response).otherwise(
            _parse_fallback(record_type)
        ),
    }
    for name, expression in temp_columns.items():
        # The generator is an optimization barrier: it stops Spark from inlining the parse into each use.
        pages = pages.withColumn(name, explode(array(when(should_parse, expression))))
    final_response = col("_response")
    output_columns = {
        "readable": final_response.isNotNull(),
        "total": as_number(final_response["total"]),
        "data": final_response["data"],
    }
    return pages.withColumns(output_columns).drop(*temp_columns)


def flatten_records(
    parsed_pages: DataFrame, route: Route, *page_columns: str
) -> DataFrame:
    """Return one row per record, with `page_columns`, its `position` in the request and the staging columns."""
    records = parsed_pages.select("*", posexplode("data").alias("_index", "_record"))
    return records.select(
        *page_columns,
        (col("page_offset").cast("bigint") + col("_index")).alias("position"),
        *(col("_record")[field].alias(name) for field, name in route.fields.items()),
    )


def _get_latest_pages(
    parsed_pages: DataFrame, *extra_columns: str
) -> RangePartitionedTable:
    """Return summary metrics of the latest page for each request and offset."""
    # A client only requests multiples of the page length, so pages at other offsets are not counted.
    is_aligned = (col("page_offset") >= 0) & try_mod(
        "page_offset", "page_length"
    ).eqNullSafe(0)
    page_summaries = parsed_pages.select(
        "page_id",
        "request_id",
        "route",
        "page_offset",
        "page_length",
        col("http_status").eqNullSafe(HTTP_OK).alias("answered"),
        "readable",
        is_aligned.cast("int").alias("pages"),
        zeroifnull(when(is_aligned, array_size("data"))).alias("records"),
        zeroifnull("total").alias("announced"),
        *extra_columns,
    )
    return RangePartitionedTable(
        keep_last(page_summaries, ["request_id", "page_offset"], ["page_id"]),
        ["request_id"],
        "page_offset",
    )


def audit_requests(parsed_pages: DataFrame) -> DataFrame:
    """Return each request's `route`, `page_length`, `outcome`, `stop_offset`, `pages_read` and `records_read`.

    Starting from offset 0, a request stops at the first page that is missing (`missing_page`), failed
    (`http_error`), unreadable (`bad_body`) or empty (`empty_page`), or at which the cumulative record
    count reaches that page's reported total (`complete`).
    """
    return _audit_pagination(_get_latest_pages(parsed_pages))


def _audit_pagination(pages: RangePartitionedTable) -> DataFrame:
    pages_with_totals = pages.running_totals(["pages", "records"])
    expected_offset = col("pages_before") * col("page_length")
    outcome = (
        when(col("pages") == 0, None)
        .when(col("page_offset") > expected_offset, "missing_page")
        .when(~col("answered"), "http_error")
        .when(~col("readable"), "bad_body")
        .when(col("records") == 0, "empty_page")
        .when(col("records_before") + col("records") >= col("announced"), "complete")
    )
    is_complete = (outcome == "complete").cast("int")
    stop_at_page = struct(
        outcome.alias("outcome"),
        expected_offset.alias("stop_offset"),
        (col("pages_before") + is_complete).alias("pages_read"),
        (col("records_before") + is_complete * col("records")).alias("records_read"),
    )
    stop_after_last_page = struct(
        lit("missing_page").alias("outcome"),
        (F.sum("pages") * F.max("page_length")).alias("stop_offset"),
        F.sum("pages").alias("pages_read"),
        F.sum("records").alias("records_read"),
    )
    first_stop = min_by(stop_at_page, when(outcome.isNotNull(), col("page_offset")))
    return (
        pages_with_totals.groupBy("request_id")
        .agg(
            F.max("route").alias("route"),
            F.max("page_length").alias("page_length"),
            coalesce(first_stop, stop_after_last_page).alias("stop"),
        )
        .select("request_id", "route", "page_length", "stop.*")
    )


def explode_page_steps(df: DataFrame, page_count_column: str) -> DataFrame:
    """Explode each row into one row per zero-based page index (`step`), in blocks to limit array size."""
    last_index = col(page_count_column) - 1
    block_starts = sequence(lit(0), last_index, lit(_PAGES_PER_BLOCK))
    page_indices = sequence(
        col("_block"), least(col("_block") + _PAGES_PER_BLOCK - 1, last_index)
    )
    blocks = df.where(last_index >= 0).withColumn("_block", explode(block_starts))
    return blocks.withColumn("step", explode(page_indices)).drop("_block")


def read_complete_requests(
    pages: DataFrame, route: Route, *page_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records of a route's complete requests and the audit rows of its incomplete requests.

    Records are identified by `request_id` and `position`. Each body is parsed once, into a checkpoint
    shared by both outputs. Raw bodies are never shuffled, and pages are selected by joining on a row id,
    so even a very large request causes no skew.
    """
    parsed_pages = parse_pages(
        pages.where(col("route") == route.name), route.fields
    ).drop("body")
    parsed_pages = materialize(
        parsed_pages.withColumn("_page", monotonically_increasing_id())
    )
    latest_pages = _get_latest_pages(parsed_pages, "_page")
    audit = materialize(_audit_pagination(latest_pages))
    is_complete = col("outcome").isin(*COMPLETE_OUTCOMES)
    page_keys = explode_page_steps(audit.where(is_complete), "pages_read").select(
        "request_id",
        (col("step") * col("page_length")).cast("int").alias("page_offset"),
    )
    # Size estimates ignore the explode in `page_keys`, so use join hints to prevent a broadcast.
    selected_page_ids = latest_pages.rows.join(
        page_keys.hint("merge"), page_keys.columns, "left_semi"
    ).select("_page")
    selected_pages = parsed_pages.where(array_size("data") > 0).join(
        selected_page_ids.hint("shuffle_hash"), "_page", "left_semi"
    )
    return flatten_records(
        selected_pages, route, "request_id", *page_columns
    ), audit.where(~is_complete)
