"""Test that composite jobs write all their output tables and that job options take effect."""

import pytest

from gridmart.functions.periods import Calendar
from gridmart.plans.marts.cubes import retail_cube
from gridmart.plans.quality import staged
from gridmart.plans.transform.facts import align_indicators_on_cpi, build_fact_macro
from gridmart.plans.transform.indicators import clean_indicator_records
from gridmart.plans.transform.zones import build_clean_zone
from gridmart.sources.csv_zone import read_external_csv
from tests import awkward
from tests.support import assert_rows_equal, write_inputs

SECTIONS = (
    staged.staged_sparsity,
    staged.missing_by_column,
    staged.missing_by_country,
    staged.fuel_imbalance,
    staged.indicator_mean_imbalance,
    staged.iqr_outliers,
    staged.iqr_outliers_by_country,
)


def test_analysis_manifest_matches_written_tables(spark, awkward_dir, tmp_path):
    build_clean_zone(spark, awkward_dir, str(tmp_path))
    manifest = read_external_csv(
        spark, str(tmp_path / "analysis/manifest"), infer_types=True
    ).collect()
    assert len(manifest) == 7
    for table_name, row_count, num_bytes in manifest:
        folder = tmp_path / "analysis" / table_name
        assert read_external_csv(spark, str(folder)).count() == row_count > 0
        assert sum(path.stat().st_size for path in folder.glob("*.csv")) == num_bytes


def _write_indicator_inputs(tmp_path, *rows):
    records = [
        {
            "record_id": i,
            "indicator": indicator,
            "period_raw": period_raw,
            "country": "Homeland",
            "value": value,
        }
        for i, (indicator, period_raw, value) in enumerate(rows)
    ]
    return write_inputs(
        tmp_path, indicator_records=records, economies=awkward.economies()
    )


def test_only_fact_macro_uses_current_year_gdp_when_january_cpi_is_missing(
    spark, tmp_path
):
    data_dir = _write_indicator_inputs(
        tmp_path,
        ("cpi", "2012M01", "1"),
        ("cpi", "2013M02", "1"),
        ("gdp", "2012", "5"),
        ("gdp", "2013", "6"),
    )
    calendar = Calendar("2012-01", "2013-12")
    columns = ("period", "gdp_current_usd_mn")
    assert_rows_equal(
        build_fact_macro(spark, data_dir, calendar).select(*columns),
        [("2012-01", 5.0), ("2013-02", 6.0)],
    )
    aligned_df = align_indicators_on_cpi(spark, data_dir, calendar).select(
        *columns, "gdp_differs"
    )
    assert_rows_equal(aligned_df, [("2012-01", 5.0, False), ("2013-02", 5.0, True)])


def test_cleaning_can_expand_annual_records_to_months(spark, tmp_path):
    data_dir = _write_indicator_inputs(
        tmp_path, ("gdp", "2022M03", "1"), ("gdp", "2022", "2"), ("gdp", "2022M04", "3")
    )
    cleaned_df = clean_indicator_records(spark, data_dir, expand_years=True).select(
        "month", "value"
    )
    assert_rows_equal(
        cleaned_df, [(month, 1.0 if month == 3 else 2.0) for month in range(1, 13)]
    )


def test_sector_rollup_includes_total_sector_only_when_enabled(spark, tmp_path):
    sales = {"RES": 1, "COM": 2, "IND": 3, "ALL": 6}
    rows = [
        {
            "period": "2022-01",
            "country_code": "US",
            "sector_id": sector_id,
            "retail_sales_mwh": sales[sector_id],
        }
        for sector_id in sales
    ]
    data_dir = write_inputs(tmp_path, stored_retail=rows)
    for include_total, expected in ((False, 6.0), (True, 12.0)):
        cube_df = retail_cube(spark, data_dir, count_total_sector=include_total)
        assert (
            cube_df.where("year IS NULL AND sector_id IS NULL").first().total_sales
            == expected
        )
