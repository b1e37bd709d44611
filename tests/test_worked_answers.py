"""Test jobs against hand-calculated results on small datasets, independently of their SQL statements."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridmart.jobs import JOBS
from tests import awkward
from tests.support import assert_rows_equal, write_inputs


def _make_rows(column_names, *rows, **constants):
    return [{**dict(zip(column_names.split(), row)), **constants} for row in rows]


def _make_staged_records(column_names, *rows):
    return _make_rows(
        f"record_id {column_names}",
        *((idx, *row) for idx, row in enumerate(rows, 1)),
        extracted_at=awkward.LANDED_AT,
    )


def _make_monthly_series(country_code, sector="ALL", **columns):
    months = enumerate(zip(*columns.values()), 1)
    rows = ((f"2022-{month:02d}", *values) for month, values in months)
    return _make_rows(
        f"period {' '.join(columns)}",
        *rows,
        country_code=country_code,
        sector_id=sector,
    )


def _make_fuel_mix(country_code, *solar_shares):
    """Build solar and coal rows totaling 100 MWh per month from June 2022; the last share is for January 2023."""
    periods = [
        *(f"2022-{month:02d}" for month in range(6, 5 + len(solar_shares))),
        "2023-01",
    ]
    rows = (
        row
        for period, share in zip(periods, solar_shares)
        for row in (
            (period, "SUN", "Renewable", True, share),
            (period, "COL", "Fossil", False, 100 - share),
        )
    )
    return _make_rows(
        "period fuel_type_id fuel_category is_renewable net_generation_mwh",
        *rows,
        country_code=country_code,
    )


STAGED_INPUTS = {
    "economies": awkward.economies(["US", "AA"]),
    "fuel_codes": awkward.FUEL_CODES,
    "retail_records": _make_staged_records(
        "period stateid sectorid price sales revenue",
        ("2022-2", "US", "RES", "NM", "10", "1.5"),
        ("2022-02", "US", "RES", "9", "9", "9"),
        ("2023-02", "US", "RES", "12", "2e+1", ""),
        ("2021-12", "AA", "TRA", " 7 ", None, None),
        ("2022-02", "us", "RES", "1", "1", "1"),
        ("2022-13", "US", "RES", "1", "1", "1"),
        ("2022-02", "US", "TOOLONG", "1", "1", "1"),
    ),
    "generation_records": _make_staged_records(
        "period location sectorid fueltypeid generation",
        ("2022-02", "US", "01", "SUN", "-4"),
        ("2022-02", "US", "1", "SUN", "50"),
        ("2022-02", "US", "2", "COL", "50"),
        ("2025-01", "AA", "1.0", "BIO", ".."),
    ),
    "indicator_records": _make_staged_records(
        "indicator period_raw country value",
        ("gdp", "2021", "Homeland", "1"),
        ("gdp", "2022.0", "Homeland", "100"),
        ("gdp", "2023", "Homeland", "200"),
        ("cpi", "2022M1", "Homeland", ".."),
        ("cpi", "2022-01", "Homeland", "9"),
        ("cpi", "2023M02", "Homeland", "3"),
        ("unemployment", "2023M02", "Homeland", "4"),
        ("unemployment", "2022M02", "Homeland", "5"),
        ("cpi", "2022M02", "HOMELAND", "6"),
    ),
    "stored_countries": _make_rows("country_id country_code", (7, "US"), (9, "ZZ")),
    "stored_retail": _make_rows(
        "period sector_id country_code time_id year price_cents_kwh retail_sales_mwh",
        ("2022-01", "RES", "US", 1, 2022, 1.0, 1.0),
        ("2022-02", "RES", "US", 2, 2022, 8.0, 10.0),
        ("2022-02", "RES", "ZZ", 2, 2022, 1.0, 1.0),
    ),
    "stored_macro": _make_rows(
        "period year quarter month country_code country_name gdp_current_usd_mn",
        ("2022-01", 2022, 1, 1, "US", "Homeland", 100.0),
    ),
}
PRICE_INPUTS = {
    "stored_retail": _make_rows(
        "period sector_id country_code price_cents_kwh cpi_pct_yoy retail_sales_mwh revenue_million_usd",
        ("2021-12", "IND", "US", 99.0, 99.0, 99.0, 99.0),
        ("2023-01", "IND", "US", 8.0, 1.0001, 1.005, 0.1),
        ("2023-02", "IND", "US", None, None, 1.0, 0.2),
        ("2023-01", "IND", "AA", 1.0001, 1.0, None, None),
        ("2023-01", "RES", "US", 0.0, None, None, 0.7),
        ("2024-04", "IND", "US", 8.01, None, None, 31.0),
        ("2024-04", "RES", "US", 5.0, None, None, 69.0),
        ("2023-01", "RES", "BB", None, None, None, 1.0),
        ("2024-04", "RES", "BB", None, None, None, 799.0),
        ("2024-04", "COM", "BB", None, None, None, 1.0),
    )
    + _make_monthly_series(
        "US",
        price_cents_kwh=[2.27225],
        exchange_rate_lcu_usd=[None],
        gdp_current_usd_mn=[-1.005],
    )
}
# Prices per country at exchange rates 1, 2, 3, 4. With four observations, the p-value is 1 - |r|.
PRICES_BY_COUNTRY = {
    "A": [3, 5, 7, 9],
    "B": [1, 3, 4, 2],
    "C": [4, 2, 3, 1],
    "D": [2, 4, 1, 3],
    "E": [5, 5, 5, 5],
}
EXCHANGE_RATE_INPUTS = {
    "stored_retail": [
        row
        for country_code, prices in PRICES_BY_COUNTRY.items()
        for row in _make_monthly_series(
            country_code, exchange_rate_lcu_usd=[1, 2, 3, 4], price_cents_kwh=prices
        )
    ]
}
# Country A's six-month rolling CPI standard deviations are sqrt(0.3), sqrt(0.3), sqrt(0.3) and sqrt(1.2).
FUEL_MIX_INPUTS = {
    "stored_retail": _make_monthly_series(
        "A", cpi_pct_yoy=[1, 1, 1, 0, 0, 0, 1, 1, 1 + (math.sqrt(5.76) - 0.6)]
    ),
    "stored_generation": [
        *_make_fuel_mix("A", 30, 30, 30, 10, 40),
        *_make_fuel_mix("B", 10, 20),
        *_make_fuel_mix("C", 20, 20),
    ],
}
STABILITY_INPUTS = {
    "stored_retail": _make_monthly_series(
        "US", "IND", price_cents_kwh=[7, 9, 8, 12, 10, 15, 9, 11, 16, 12, 13, 18]
    ),
    "stored_macro": _make_monthly_series(
        "A", industrial_prod_usd=[100 * 0.9**month for month in range(12)]
    ),
}
NULL_MACRO_VALUES = (None,) * 5

WORKED_EXAMPLES = {
    # January 2023 has no CPI record, so the retail fact forward-fills the 2022 GDP while the macro fact does not.
    "build_fact_retail": (
        STAGED_INPUTS,
        [
            ("2022-02", 2, "RES", "US", 2022, None, 10.0, 1.5, *NULL_MACRO_VALUES),
            (
                "2023-02",
                14,
                "RES",
                "US",
                2023,
                12.0,
                20.0,
                None,
                3.0,
                100.0,
                None,
                4.0,
                None,
            ),
            ("2021-12", None, "TRA", "AA", 2021, 7.0, None, None, *NULL_MACRO_VALUES),
        ],
    ),
    "build_fact_generation": (
        STAGED_INPUTS,
        [
            ("2022-02", 2, "SUN", "US", "Solar", "Renewable", True, -4.0, 2022),
            ("2025-01", None, "BIO", "AA", "Other", "Other", False, None, 2025),
        ],
    ),
    "build_fact_macro": (
        STAGED_INPUTS,
        [
            ("2022-01", 2022, 1, 1, "US", "Homeland", None, None, None, None, 100.0),
            ("2023-02", 2023, 1, 2, "US", "Homeland", 3.0, None, None, 4.0, 200.0),
        ],
    ),
    "load_warehouse": (
        STAGED_INPUTS,
        [
            ("dim_time", 0, 36, 0, 36),
            ("dim_sector", 0, 4, 0, 4),
            ("dim_fuel_type", 0, 3, 0, 3),
            ("dim_country", 2, 2, 1, 3),
            ("fact_retail", 3, 3, 2, 4),
            ("fact_generation", 0, 2, 0, 2),
            ("fact_macro", 1, 2, 1, 2),
        ],
    ),
    "preview_load_changes": (
        STAGED_INPUTS,
        [
            (
                "fact_retail",
                "2022-02",
                "US",
                "RES",
                "revised",
                "price_cents_kwh,revenue_million_usd",
            ),
            ("fact_retail", "2022-02", "ZZ", "RES", "removed", None),
            ("fact_retail", "2023-02", "US", "RES", "added", None),
            ("fact_retail", "2021-12", "AA", "TRA", "added", None),
            ("fact_generation", "2022-02", "US", "SUN", "added", None),
            ("fact_generation", "2025-01", "AA", "BIO", "added", None),
            ("fact_macro", "2023-02", "US", "", "added", None),
        ],
    ),
    "monthly_price_vs_cpi": (
        PRICE_INPUTS,
        [
            ("2023-01", 2023, 1, "Q1", "Industrial", 4.5001, 1.0001),
            ("2023-02", 2023, 2, "Q1", "Industrial", None, None),
            ("2024-04", 2024, 4, "Q2", "Industrial", 8.01, None),
        ],
    ),
    "quarterly_price_by_sector": (
        PRICE_INPUTS,
        [
            (2023, "Q1", "Industrial", 4.5001, 8.0, 1.0001, 1.0001),
            (2023, "Q1", "Residential", 0.0, 0.0, 0.0, None),
            (2024, "Q2", "Industrial", 8.01, 8.01, 8.01, None),
            (2024, "Q2", "Residential", 5.0, 5.0, 5.0, None),
            (2024, "Q2", "Commercial", None, None, None, None),
        ],
    ),
    "yoy_price_change": (
        PRICE_INPUTS,
        [
            ("US", "Industrial", 2023, 8.0, None, None),
            ("US", "Industrial", 2024, 8.01, 8.0, 0.13),
            ("US", "Residential", 2023, 0.0, None, None),
            ("US", "Residential", 2024, 5.0, 0.0, None),
            ("AA", "Industrial", 2023, 1.0001, None, None),
            ("BB", "Residential", 2023, None, None, None),
            ("BB", "Residential", 2024, None, None, None),
            ("BB", "Commercial", 2024, None, None, None),
        ],
    ),
    "quarterly_production_vs_sales": (
        PRICE_INPUTS,
        [
            ("US", 2023, "Q1", None, 2.01, 8.0, None),
            ("US", 2024, "Q2", None, None, 8.01, None),
            ("AA", 2023, "Q1", None, None, 1.0001, None),
        ],
    ),
    "revenue_share_by_sector": (
        PRICE_INPUTS,
        [
            ("US", 2023, "Industrial", 0.3, 0.15, 30.0),
            ("US", 2023, "Residential", 0.7, 0.7, 70.0),
            ("US", 2024, "Industrial", 31.0, 31.0, 31.0),
            ("US", 2024, "Residential", 69.0, 69.0, 69.0),
            ("AA", 2023, "Industrial", None, None, None),
            ("BB", 2023, "Residential", 1.0, 1.0, 100.0),
            ("BB", 2024, "Residential", 799.0, 799.0, 99.88),
            ("BB", 2024, "Commercial", 1.0, 1.0, 0.13),
        ],
    ),
    "monthly_fx_vs_price": (
        PRICE_INPUTS,
        [("US", "2022-01", 2022, 1, "January", None, 2.2723, -1.01)],
    ),
    "revenue_structure_shift": (
        PRICE_INPUTS,
        [
            ("US", 2023, 70.0, None, 30.0, False, None, None),
            ("US", 2024, 69.0, None, 31.0, True, -1.0, False),
            ("AA", 2023, None, None, None, None, None, None),
            ("BB", 2023, 100.0, None, None, None, None, None),
            ("BB", 2024, 99.88, 0.13, None, None, -0.12, False),
        ],
    ),
    "fx_price_verdict": (
        EXCHANGE_RATE_INPUTS,
        [
            ("A", 4, 2.0, 1.0, 0.0, 1.0, 0.0, True, "strong"),
            ("B", 4, 0.4, 1.5, math.sqrt(0.42), 0.4, 0.6, False, "moderate"),
            ("C", 4, -0.8, 4.5, math.sqrt(0.18), -0.8, 0.2, False, "reversed"),
            ("D", 4, 0.0, 2.5, math.sqrt(0.5), 0.0, 1.0, False, "not supported"),
            ("E", 4, None, None, None, None, None, None, "no test"),
        ],
    ),
    "mix_shift_test": (
        FUEL_MIX_INPUTS,
        [
            (
                "A",
                4,
                -1.0,
                0.0,
                -32 / math.sqrt(300 * 4.08),
                1.0,
                15.0,
                -15.0,
                "supported",
            ),
            ("B", 0, None, None, None, None, 10.0, -10.0, "partial"),
            ("C", 0, None, None, None, None, 0.0, 0.0, "not supported"),
        ],
    ),
    # Production falls by exactly 10% each month, so its percentage change has zero variance.
    "price_production_best_lag": (
        STABILITY_INPUTS,
        [("A", 0, 0.0, 1.0, "not supported")],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in WORKED_EXAMPLES.items()
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(
                lambda name: JOBS[name](spark, input_dirs[name]).collect(), name
            )
            for name in WORKED_EXAMPLES
        }


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), WORKED_EXAMPLES[name][1])


def test_residential_share_change_above_one_point_is_structural_shift(spark, tmp_path):
    revenues = [
        ("2023-01", "RES", 50),
        ("2023-01", "COM", 50),
        ("2024-01", "RES", 51.01),
        ("2024-01", "COM", 48.99),
    ]
    retail_rows = _make_rows(
        "period sector_id revenue_million_usd", *revenues, country_code="US"
    )
    shifts_df = JOBS["revenue_structure_shift"](
        spark, write_inputs(tmp_path, stored_retail=retail_rows)
    )
    expected = [(2023, None, None), (2024, 1.01, True)]
    assert_rows_equal(
        shifts_df.select("year", "residential_change", "structural_shift"), expected
    )
