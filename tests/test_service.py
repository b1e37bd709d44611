"""Tests for the paginated API client, using fake transports instead of the network."""

import io
import json
from dataclasses import replace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PySparkException

from gridmart.model import CALENDAR, INDICATORS
from gridmart.plans.ingest.landing import (
    land_indicator_files,
    land_lists,
    land_service_pages,
)
from gridmart.plans.ingest.pages import (
    audit_paged_requests,
    extract_retail_pages,
    replay_service_pages,
)
from gridmart.plans.load.daily import daily_warehouse_run
from gridmart.plans.reports.prices import monthly_price_vs_cpi
from gridmart.schema import ECONOMIES, SERVICE_REPLIES, SERVICE_REQUESTS
from gridmart.sources import service as service_module
from gridmart.sources.service import (
    DATASETS,
    KEY_VARIABLE,
    URL_VARIABLE,
    Service,
    ServiceError,
    fetch_pages,
    http_get,
)
from gridmart.sources.tables import append_table
from gridmart.streaming.pages import stream_page_ingest
from tests import awkward
from tests.support import assert_rows_equal, write_inputs

# Dummy URL and API key for testing.
SERVICE = Service(
    "https://service.invalid/v2/",
    "made-up-key",
    5,
    connections=2,
    wave_calls=4,
    first_pause=0,
)


def _make_fake_transport(totals, calls_file=None, cut_off_at=None):
    """Return a Service whose fake transport serves `totals[area]` records per area and optionally logs calls."""

    def transport(url, timeout):
        query = parse_qs(urlsplit(url).query)
        [area] = query.get("facets[stateid][]") or query["facets[location][]"]
        offset = int(query["offset"][0])
        length = int(query["length"][0])
        if calls_file:
            with open(calls_file, "a") as call_log:
                call_log.write(f"{url}\n")
        records = [
            {"stateid": area, "sales": i}
            for i in range(totals[area])[offset : offset + length]
        ]
        body = json.dumps({"response": {"total": str(totals[area]), "data": records}})
        return 200, body[:20] if offset == cut_off_at else body

    return replace(SERVICE, transport=transport)


def test_pages_are_fetched_once_and_assigned_new_ids(spark, frame, tmp_path):
    totals = {"US": 12, "A&B": 5, "NONE": 0}
    data_dir = str(tmp_path / "in")
    calls_file = tmp_path / "calls"
    append_table(
        frame(ECONOMIES.ddl, [(code, code, None, None) for code in totals]),
        data_dir,
        ECONOMIES,
    )

    pages = land_service_pages(
        spark, data_dir, _make_fake_transport(totals, str(calls_file))
    ).collect()
    assert sorted(page.page_offset for page in pages) == [0] * 6 + [5, 5, 10, 10]
    assert sorted(page.page_id for page in pages) == list(range(1, 11))
    assert len(calls_file.read_text().splitlines()) == 10
    records_df = extract_retail_pages(spark, data_dir).select(
        "stateid", "position", "sales"
    )
    assert_rows_equal(
        records_df,
        [(area, i, float(i)) for area, total in totals.items() for i in range(total)],
    )

    rerun_pages = land_service_pages(
        spark, data_dir, _make_fake_transport(totals)
    ).collect()
    assert min(min(page.page_id, page.request_id) for page in rerun_pages) == 11


def test_fetch_raises_on_truncated_page(frame):
    with pytest.raises(ServiceError, match="bad_body at offset 5"):
        fetch_pages(
            frame("area string", [("US",)]),
            _make_fake_transport({"US": 12}, cut_off_at=5),
            CALENDAR,
        )


def test_json_parsing_is_strict_and_malformed_page_fails_request(spark, tmp_path):
    valid_body = '{"response": {"total": 3, "data": [{"period": "a b"}]}}'
    # (second page body, expected outcome, expected record count). Bodies are synthetic, some deliberately malformed.
    cases = [
        (valid_body, "complete", 3),
        (valid_body.replace('"total"', '"data": [], "total"'), "complete", 3),
        (
            valid_body.replace("[{", '[{}, 7, {"period": [1], "price": {"a": 1}}, {'),
            "complete",
            6,
        ),
        ('{"response": {"data": {}}}', "empty_page", 2),
        (valid_body.replace("a b", "a\tb"), "bad_body", 0),
        (valid_body.replace('"period": "a b"', '"skipped": "a\tb"'), "bad_body", 0),
        (valid_body.replace('"', "'"), "bad_body", 0),
        (valid_body.replace("3", "NaN"), "bad_body", 0),
        (valid_body.replace("}]", "},]"), "bad_body", 0),
        (valid_body.replace("[", "").replace("]", ""), "bad_body", 0),
        *(
            (valid_body + suffix, "bad_body", 0)
            for suffix in (",1] junk", " x", "," + valid_body, "]}", ",", '],"a":[{}')
        ),
    ]
    pages = [awkward.page(2 * i, i, 0, [{}, {}], 3) for i in range(len(cases))]
    pages += [
        awkward.page(2 * i + 1, i, 2, [], 0, body=case[0])
        for i, case in enumerate(cases)
    ]
    data_dir = write_inputs(tmp_path, api_pages=pages)

    staged_counts = dict(
        extract_retail_pages(spark, data_dir).groupBy("request_id").count().collect()
    )
    audit_rows = audit_paged_requests(spark, data_dir).collect()
    actual = [
        (cases[row.request_id][0], row.outcome, staged_counts.get(row.request_id, 0))
        for row in audit_rows
    ]
    assert_rows_equal(actual, cases)
    assert stream_page_ingest(spark, data_dir).first().bad_pages == sum(
        case[1] == "bad_body" for case in cases
    )


def test_replay_matches_client_on_partial_pages_and_retries(spark, frame, tmp_path):
    def make_body(record_count, total):
        return json.dumps(
            {"response": {"total": total, "data": [{"stateid": "US"}] * record_count}}
        )

    attempts_by_page = {
        ("short", 0): [(503, None), (200, make_body(2, 5)), (200, make_body(5, 5))],
        ("short", 5000): [(200, make_body(2, 5))],
        ("short", 10000): [(None, None), (200, make_body(1, "5"))],
        ("busy", 0): [(429, None)] * 3 + [(200, make_body(1, 1))],
        ("refused", 0): [(403, None), (200, make_body(1, 1))],
        ("lost", 0): [(200, make_body(1, 2))],
        ("unasked", 0): [(200, make_body(1, 1))],
    }
    params = ("RES", "2022-01", "2022-12")
    responses = [
        ("retail", area, *params, offset, *response)
        for (area, offset), attempts in attempts_by_page.items()
        for response in attempts
    ]
    requests = [
        ("retail", area, "RES", "2022-01", "2022-12")
        for area in ("short", "short", "busy", "refused", "lost")
    ]
    for spec, rows in ((SERVICE_REPLIES, responses), (SERVICE_REQUESTS, requests)):
        append_table(
            frame(spec.ddl, [(row_id, *row) for row_id, row in enumerate(rows)]),
            str(tmp_path),
            spec,
        )

    outcomes_df = replay_service_pages(spark, str(tmp_path), str(tmp_path)).select(
        "areas", "outcome", "stop_offset"
    )
    failures = [
        ("busy", "http_error", 0),
        ("refused", "http_error", 0),
        ("lost", "http_error", 5000),
    ]
    assert_rows_equal(outcomes_df, [("short", "complete", 10000)] * 2 + failures)
    assert extract_retail_pages(spark, str(tmp_path / "replayed")).count() == 10


def test_fetch_raises_on_403_without_leaking_api_key(frame):
    with pytest.raises(PySparkException, match="status 403") as exc_info:
        fetch_pages(
            frame("area string", [("US",)]),
            replace(SERVICE, transport=lambda url, timeout: (403, None)),
            CALENDAR,
        )
    assert SERVICE.key not in f"{exc_info.value} {SERVICE!r}"


def test_query_includes_measures_facets_date_range_and_deterministic_sort():
    url = urlsplit(DATASETS[1].query(CALENDAR) + "US")
    query = parse_qs(url.query)
    assert (query["start"], query["end"], query["data[0]"]) == (
        ["2022-01"],
        ["2024-12"],
        ["generation"],
    )
    assert (
        query["facets[location][]"] == ["US"]
        and len(query["facets[fueltypeid][]"]) == 8
    )
    assert [query[f"sort[{i}][column]"] for i in range(3)] == [
        ["period"],
        ["sectorid"],
        ["fueltypeid"],
    ]


def test_retries_only_transient_errors():
    def make_service(*statuses):
        status_iter = iter(statuses)
        return replace(
            SERVICE, transport=lambda url, timeout: (next(status_iter), "body")
        )

    assert make_service(None, 429, 200).page("path?a=b", 0) == "body"
    for statuses in ((503, 503, 503, 200), (404, 200)):
        with pytest.raises(ServiceError, match=f"status {statuses[0]}"):
            make_service(*statuses).page("path?a=b", 0)


def test_api_key_is_redacted_from_response():
    echo_service = replace(
        SERVICE,
        transport=lambda url, timeout: (
            200,
            json.dumps({"request": {"api_key": SERVICE.key}}),
        ),
    )
    assert json.loads(echo_service.page("path?a=b", 0)) == {
        "request": {"api_key": "redacted"}
    }


def test_from_environment_requires_api_key():
    assert (
        Service.from_environment(
            {URL_VARIABLE: SERVICE.url, KEY_VARIABLE: SERVICE.key}
        ).page_length
        == 5000
    )
    with pytest.raises(ServiceError, match=KEY_VARIABLE):
        Service.from_environment({URL_VARIABLE: SERVICE.url})


def test_http_get_maps_errors_to_statuses(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    outcomes = iter(
        [
            FakeResponse("é".encode()),
            HTTPError(SERVICE.url, 429, "slow down", None, None),
            URLError("no route"),
        ]
    )

    def fake_urlopen(url, timeout):
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(service_module, "urlopen", fake_urlopen)
    assert [http_get(SERVICE.url, 1) for _ in range(3)] == [
        (200, "é"),
        (429, None),
        (None, None),
    ]


def test_pipeline_runs_end_to_end_from_empty_directory(spark, tmp_path):
    def transport(url, timeout):
        record = {
            "period": "2022-01",
            "stateid": "US",
            "sectorid": "IND",
            "price": "7.25",
        }
        return 200, json.dumps({"response": {"total": 1, "data": [record]}})

    data_dir = str(tmp_path / "in")
    wide_csv = tmp_path / "wide.csv"
    wide_csv.write_text("period_raw,United States,China\n2022M01,7.5,0.9\n")
    assert land_lists(spark, data_dir).count() == 8
    land_indicator_files(spark, data_dir, dict.fromkeys(INDICATORS, str(wide_csv)))
    land_service_pages(spark, data_dir, replace(SERVICE, transport=transport))
    daily_warehouse_run(spark, data_dir, str(tmp_path))
    report_df = monthly_price_vs_cpi(spark, str(tmp_path / "warehouse"))
    assert_rows_equal(report_df, [("2022-01", 2022, 1, "Q1", "Industrial", 7.25, 7.5)])
