"""End-to-end tests from landed API pages and workbooks to record tables, quality report, clean zone and warehouse."""

import random

import pytest

from gridmart.model import INDICATORS
from gridmart.plans.ingest.indicator_files import MissingIndicatorError
from gridmart.plans.ingest.landing import land_indicator_files
from gridmart.plans.ingest.records import stage_landed_sources
from gridmart.plans.load.daily import daily_warehouse_run
from gridmart.plans.load.workbooks import load_macro_from_workbooks
from gridmart.plans.quality.roles import summarize_by_column_role
from gridmart.plans.transform.analysts import landed_files_to_clean_zone
from gridmart.plans.transform.facts import build_fact_retail
from gridmart.schema import WORKBOOK_FILES
from gridmart.sources.workbooks import FILE_ROW, read_sheet_rows
from tests import awkward
from tests.support import (
    arrow_table,
    assert_rows_equal,
    link_input_tables,
    write_inputs,
)


def _make_workbook_record(file_id, indicator, data, layout="period_rows"):
    content = (
        data if isinstance(data, bytes) else awkward.make_workbook({"monthly": data})
    )
    return {
        "file_id": file_id,
        "indicator": indicator,
        "layout": layout,
        "file_name": "book.xlsx",
        "content": content,
    }


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    retail_record = {
        "period": "2022-1",
        "stateid": "US",
        "sectorid": "RES",
        "price": "7.5",
    }
    generation_record = {
        "period": "2022-01",
        "location": "",
        "sectorid": 1,
        "fueltypeid": "SUN",
        "generation": 8,
    }
    years = [2019, 2020, 2021, 2022, 2023]
    return write_inputs(
        tmp_path_factory.mktemp("landed"),
        api_pages=[
            awkward.page(1, 5, 0, [retail_record | {"price": "NM"}], 1),
            awkward.page(2, 4, 0, [retail_record], 1),
            awkward.page(3, 3, 0, [retail_record, retail_record], 3),
            awkward.page(4, 6, 0, [generation_record], 1, route="generation"),
        ],
        workbook_files=[
            _make_workbook_record(
                1,
                "cpi",
                [
                    [None, "Aria, Rep.", "Homeland"],
                    ["2022M01", "..", 3],
                    ["2022M02", None, 4],
                ],
            ),
            _make_workbook_record(
                2,
                "gdp",
                [["note"], ["name", *years], ["Homeland", 1, 2, 3, 100]],
                "country_rows",
            ),
            _make_workbook_record(3, "gdp", b"made up, and no workbook"),
        ],
        indicator_files=awkward.indicator_files(
            {
                "cpi": 'period_raw,"Aria, Rep."\n2022M01,9\n2022M03,5',
                "gdp": "period_raw,Homeland\n2022,7",
            }
        ),
        economies=awkward.economies(["US", "AA"]),
        fuel_codes=awkward.FUEL_CODES,
        stored_macro=[
            {"period": period, "country_code": "ZZ"}
            for period in ("2022-01", "2022-04")
        ],
    )


def test_staged_records_are_readable_by_downstream_jobs(spark, landed, tmp_path):
    expected = [
        ("retail_records", 1, "2022-1", "US", "RES", 7.5, None),
        ("retail_records", 2, "2022-1", "US", "RES", None, "NM"),
        ("generation_records", 1, "2022-01", "", "SUN", 8.0, None),
        ("indicator_records", 1, "2022M01", "Aria, Rep.", "cpi", None, ".."),
        ("indicator_records", 2, "2022M01", "Homeland", "cpi", 3.0, None),
        ("indicator_records", 3, "2022M02", "Homeland", "cpi", 4.0, None),
        ("indicator_records", 4, "2022", "Homeland", "gdp", 100.0, None),
        ("indicator_records", 5, "2023", "Homeland", "gdp", None, None),
    ]
    for _ in range(2):
        assert_rows_equal(stage_landed_sources(spark, landed, str(tmp_path)), expected)
    fact_df = build_fact_retail(spark, str(tmp_path / "records"))
    assert_rows_equal(
        fact_df.select("price_cents_kwh", "cpi_pct_yoy", "gdp_current_usd_mn"),
        [(7.5, 3.0, 100.0)],
    )
    for report in ("failed_retail_requests", "unreadable_workbooks"):
        assert (
            spark.read.csv(str(tmp_path / "records" / report), header=True).first()[0]
            == "3"
        )


def test_clean_zone_job_reports_staged_and_clean_totals(spark, landed, tmp_path):
    totals = {
        row[:3]: row[3:]
        for row in landed_files_to_clean_zone(spark, landed, str(tmp_path)).collect()
    }
    assert {key[:2] for key in totals} == {
        *(("staged", name) for name in ("retail", "generation", "cpi", "gdp")),
        *(("clean", name) for name in ("fact_retail", "generation", "indicators")),
    }
    assert sum(zone == "staged" for zone, *_ in totals) == 11 + 9 + 3 + 3
    assert totals["staged", "gdp", "value"] == (2, 1, None)
    assert (
        totals["staged", "generation", "location"]
        == totals["clean", "generation", "location_id"]
        == (1, 1, None)
    )
    assert totals["clean", "fact_retail", "price_cents_kwh"] == (1, 0, 7.5)
    assert totals["clean", "indicators", "cpi_pct_yoy"] == (2, 0, 7.0)
    assert spark.read.parquet(str(tmp_path / "quality/iqr_outliers")).count() == 4


def test_workbook_values_override_landed_files_even_with_same_id(
    spark, landed, tmp_path
):
    for _ in range(2):
        fact_df = load_macro_from_workbooks(spark, landed, str(tmp_path))
        expected = [
            ("2022-01", "AA", None, None, True),
            ("2022-01", "US", 3.0, 7.0, True),
            ("2022-02", "AA", None, None, True),
            ("2022-02", "US", 4.0, 7.0, True),
            ("2022-03", "AA", 5.0, None, True),
            ("2022-04", "ZZ", None, None, False),
        ]
        assert_rows_equal(
            fact_df.select(
                "period",
                "country_code",
                "cpi_pct_yoy",
                "gdp_current_usd_mn",
                "replaced",
            ),
            expected,
        )

    next_day_dir = link_input_tables(
        landed, ["api_pages", "economies", "fuel_codes"], tmp_path / "next_day"
    )
    converted_dir = str(tmp_path / "converted/workbooks/indicator=cpi")
    land_indicator_files(spark, next_day_dir, dict.fromkeys(INDICATORS, converted_dir))
    totals_df = daily_warehouse_run(spark, next_day_dir).where(
        "table_name = 'fact_macro'"
    )
    assert_rows_equal(
        totals_df.select("period", "measure_sum"), [("2022-01", 3.0), ("2022-02", 4.0)]
    )


def test_load_fails_when_indicator_has_no_file(spark, landed, tmp_path):
    with pytest.raises(MissingIndicatorError, match="gdp, industrial"):
        load_macro_from_workbooks(
            spark, link_input_tables(landed, ["workbook_files", "economies"], tmp_path)
        )


def test_single_byte_workbook_corruption_does_not_fail_job(spark):
    original = awkward.make_workbook({"monthly": [[None, "Homeland"], [2022, 1]]})
    rng = random.Random(0)
    # Corrupt one byte at a time. 12 and 14 are the ZIP compression method IDs for bzip2 and LZMA.
    corrupted = [
        original[:offset] + bytes([byte]) + original[offset + 1 :]
        for offset in range(len(original))
        for byte in (12, 14, 255, original[offset] ^ 1 << rng.randrange(8))
    ]
    files = arrow_table(
        WORKBOOK_FILES,
        [
            _make_workbook_record(file_id, "cpi", content)
            for file_id, content in enumerate(corrupted)
        ],
    )
    assert read_sheet_rows(spark.createDataFrame(files)).where(
        f"sheet_row = {FILE_ROW}"
    ).count() == len(corrupted)


def test_column_roles_are_inferred_from_headers(spark, frame, tmp_path, caplog):
    tables = {
        "generation_records": frame(
            "` generation ` string, Kind_Type string",
            [("2", "x"), ("NM", "x"), ("1", None)],
        ),
        "retail_records": frame("period string, stateid string", [("2022-01", "US")]),
        "indicator_records": frame(
            "indicator string, period_raw string, value string",
            [("cpi", "2022 ", "..")],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = [
        (
            "generation",
            "Kind_Type,net_generation_mwh",
            "Kind_Type",
            "net_generation_mwh",
            "x",
            2,
            2.0,
            2.0,
        ),
        ("cpi", "period_raw,value", "period_raw", "value", "2022 ", 1, 0.0, None),
    ]
    assert_rows_equal(
        summarize_by_column_role(
            spark, str(tmp_path), keys=["period", "period_raw", "Kind_Type"]
        ),
        expected,
    )
    assert "retail_records has no measure column" in caplog.text
