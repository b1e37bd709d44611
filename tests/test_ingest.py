"""Test the side effects and input validation of the ingest jobs."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from gridmart.model import INDICATORS
from gridmart.operators.constraints import ConstraintViolation
from gridmart.plans.ingest.indicator_files import (
    MissingIndicatorError,
    stage_indicator_files,
)
from gridmart.plans.ingest.landing import (
    land_indicator_files,
    land_lists,
    land_service_export,
    land_workbooks,
)
from gridmart.plans.ingest.pages import audit_paged_requests, extract_retail_pages
from gridmart.plans.ingest.workbooks import extract_period_row_workbooks
from gridmart.schema import ECONOMIES, RETAIL_RECORDS
from gridmart.sources.csv_zone import hand_over, read_csv, read_external_csv
from gridmart.sources.tables import append_table, read_table
from tests import awkward
from tests.awkward import page
from tests.support import assert_rows_equal, write_inputs


def test_csv_round_trip_preserves_values(frame, tmp_path):
    texts = [None, "", " ", " a ", "NA", "01", '"', '""', "\\", '\\"', "a,b"]
    texts += ["a\nb", "a\r\nb", "\r", "#a", "\N{BYTE ORDER MARK}é😀", "x" * 99_999]
    rows = [
        (text, 0.1 + 0.2, datetime(2025, 3, 30, 2, 30, 0, 1), text) for text in texts
    ] * 2
    df = frame("a string, x double, at timestamp_ntz, b string", rows)
    hand_over(df, str(tmp_path / "zone"))
    assert sorted(
        map(tuple, hand_over(df, str(tmp_path / "zone")).collect()), key=repr
    ) == sorted(rows, key=repr)


def test_read_csv_rejects_header_mismatch(spark, frame, tmp_path):
    hand_over(frame("a int, b int", [(1, 2)]), str(tmp_path / "zone"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "zone"), "b int, a int").collect()


def test_large_paginated_request_is_processed_across_partitions(
    spark, tmp_path, many_partitions
):
    num_pages = 10_050
    pages = [
        page(i, 1, 2 * i, [{"sales": 2 * i}, {"sales": 2 * i + 1}], 2 * num_pages - 2)
        for i in range(num_pages)
    ]
    pages += [
        page(num_pages + i, 2, 2 * i, [{}, {}], 10**6) for i in range(3000) if i != 2500
    ]
    data_dir = write_inputs(tmp_path, api_pages=pages)
    assert_rows_equal(
        audit_paged_requests(spark, data_dir),
        [
            (
                1,
                "retail",
                "complete",
                2 * num_pages - 4,
                num_pages - 1,
                2 * num_pages - 2,
            ),
            (2, "retail", "missing_page", 5000, 2500, 5000),
        ],
    )
    records_df = extract_retail_pages(spark, data_dir).select(
        "request_id", "position", "sales"
    )
    assert sorted(records_df.collect()) == [(1, i, i) for i in range(2 * num_pages - 2)]


def test_staging_keeps_all_source_fields_and_reports_failed_requests(spark, tmp_path):
    record = {
        "period": "2024-07",
        "stateDescription": "a,\n b",
        "price": "NM",
        "price-units": "cents",
    }
    pages = [
        page(1, 1, 0, [record], 1),
        page(2, 2, 0, [record] * 2, 4),
        page(3, 2, 2, [], 4, http_status=429),
    ]
    extract_retail_pages(
        spark, write_inputs(tmp_path / "in", api_pages=pages), str(tmp_path)
    )

    [staged] = read_external_csv(spark, str(tmp_path / "staging/retail")).collect()
    assert len(staged) == 13
    assert (staged.state_description, staged.price, staged.price_units) == (
        "a,\n b",
        "NM",
        "cents",
    )
    [failed] = read_external_csv(
        spark, str(tmp_path / "staging/failed_retail_requests"), infer_types=True
    ).collect()
    assert (failed.request_id, failed.outcome, failed.stop_offset) == (
        2,
        "http_error",
        2,
    )


def test_staging_maps_values_to_countries_and_reports_invalid_labels(spark, tmp_path):
    contents = {
        "cpi": 'period_raw,Homeland,"Aria, Rep."\n2022M1,1,2\n2022-02,3,4',
        "gdp": 'period_raw,"Aria, Rep."\n2023.0,5',
    }
    data_dir = write_inputs(
        tmp_path / "in",
        indicator_files=awkward.indicator_files(contents),
        economies=awkward.economies(),
    )
    staged_df = stage_indicator_files(spark, data_dir, str(tmp_path)).select(
        "indicator", "period", "country_code", "value"
    )
    assert_rows_equal(
        staged_df,
        [
            ("cpi", "2022-01", "US", 1.0),
            ("cpi", "2022-01", "AA", 2.0),
            ("gdp", "2023-01", "AA", 5.0),
        ],
    )
    assert {path.name for path in (tmp_path / "staging/indicators").glob("*=*")} == {
        "indicator=cpi",
        "indicator=gdp",
    }
    assert_rows_equal(
        read_external_csv(spark, str(tmp_path / "staging/rejected_indicator_lines")),
        [("1", "2", "cpi", "2022-02")],
    )


def test_staging_rejects_batch_with_missing_indicator(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", indicator_files=awkward.indicator_files({})[:-1]
    )
    with pytest.raises(MissingIndicatorError, match="exchange_rate"):
        stage_indicator_files(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.fixture
def new_input(frame, tmp_path):
    """Create an input directory containing only a single-row economies table."""
    append_table(
        frame(ECONOMIES.ddl, [("BB", "Côte", None, None)]),
        str(tmp_path / "in"),
        ECONOMIES,
    )
    return str(tmp_path / "in")


def test_external_csv_files_land_with_incrementing_ids(spark, tmp_path, new_input):
    for name in INDICATORS:
        (tmp_path / f"{name}.csv").write_text(
            "\N{BYTE ORDER MARK}period_raw,Côte\r\n2022,1.5\r\n", encoding="utf-8"
        )
    land_indicator_files(
        spark, new_input, {name: str(tmp_path / f"{name}.csv") for name in INDICATORS}
    )
    assert_rows_equal(
        land_indicator_files(spark, new_input, {"cpi": str(tmp_path / "cp*.csv")}),
        [(6, "cpi", "cpi.csv")],
    )
    assert_rows_equal(
        stage_indicator_files(spark, new_input).select("file_id", "value"),
        [(i, 1.5) for i in range(1, 7)],
    )
    with pytest.raises(AnalysisException):
        land_indicator_files(spark, new_input, {"cpi": str(tmp_path / "absent.csv")})
    with pytest.raises(ValueError, match="oil"):
        land_indicator_files(spark, new_input, {"oil": str(tmp_path / "cpi.csv")})


def test_lands_external_workbooks(spark, tmp_path, new_input):
    (tmp_path / "gdp.xlsx").write_bytes(
        awkward.make_workbook({"annual": [[None, "Côte"], [2022, 7]]})
    )
    land_workbooks(spark, new_input, {"gdp": str(tmp_path / "*.xlsx")})
    assert_rows_equal(
        extract_period_row_workbooks(spark, new_input),
        [(1, "gdp", 2, "2022", "Côte", 7.0)],
    )


def test_csv_export_lands_as_records_in_line_order(spark, tmp_path, new_input):
    (tmp_path / "export.csv").write_text(
        "sectorName, price ,customers,period\nz,1.5,9,2022-02\na,NM,9,2022-01\n"
    )
    land_service_export(spark, new_input, "retail", str(tmp_path / "export.csv"))
    records_df = read_table(spark, new_input, RETAIL_RECORDS).where(
        "extracted_at IS NOT NULL"
    )
    expected = [(1, "2022-02", "z", "1.5", None), (2, "2022-01", "a", "NM", None)]
    assert_rows_equal(
        records_df.select("record_id", "period", "sector_name", "price", "sales"),
        expected,
    )


def test_economies_are_validated_and_landed_only_once(spark, tmp_path):
    csv_path = tmp_path / "economies.csv"
    data_dir = str(tmp_path / "in")
    csv_path.write_text("country_name,country_code\nAria,AA\nOther Aria,AA\n")
    with pytest.raises(ConstraintViolation, match="duplicate_key"):
        land_lists(spark, data_dir, str(csv_path))
    csv_path.write_text("country_name,country_code\nAria,AA\n")
    land_lists(spark, data_dir, str(csv_path))
    assert_rows_equal(land_lists(spark, data_dir), [("AA", "Aria", None, None)])


def test_large_file_is_unpivoted_by_multiple_tasks(spark, tmp_path, many_partitions):
    content = "period_raw,Homeland\n" + "".join(
        f"2022M01,{line_no}\n" for line_no in range(1, 100_001)
    )
    files = awkward.indicator_files({"cpi": content})
    data_dir = write_inputs(
        tmp_path / "in", indicator_files=files, economies=awkward.economies()
    )
    staged_df = stage_indicator_files(spark, data_dir, str(tmp_path))
    assert (
        staged_df.count()
        == staged_df.where("value = line_no").distinct().count()
        == 100_000
    )
    assert len(staged_df.inputFiles()) > 2


def test_directory_with_unmanaged_files_is_not_overwritten(
    spark, awkward_dir, tmp_path
):
    notes_path = tmp_path / "staging/retail/notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError, match="no job wrote"):
        extract_retail_pages(spark, awkward_dir, str(tmp_path))
    assert notes_path.read_text() == "keep"
