"""Test that approximate jobs stay within their error bounds, measured against exact counts."""

from collections import defaultdict

import pytest

from gridmart.crosscheck import duckdb_sql
from gridmart.plans.quality.staged import (
    approx_distinct_members,
    approx_generation_fences,
)
from tests.support import connect_duckdb, sample_folder


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def data_dir(request):
    return (
        sample_folder("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def _read_complete_records(data_dir, columns):
    with connect_duckdb(data_dir) as connection:
        return [
            row
            for row in connection.sql(duckdb_sql("typed_generation"))
            .select(columns)
            .fetchall()
            if None not in row
        ]


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir):
    values_by_fuel = defaultdict(list)
    for fuel, value in _read_complete_records(
        data_dir, "fueltypeid, net_generation_mwh"
    ):
        values_by_fuel[fuel].append(value)
    rows = approx_generation_fences(spark, data_dir).collect()
    assert sorted(row.fuel_type_id for row in rows) == sorted(values_by_fuel)
    for row in rows:
        values = values_by_fuel[row.fuel_type_id]
        assert row.n == len(values)
        assert min(values) <= row.q1 <= row.median <= row.q3 <= max(values)
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * row.n + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * row.n - 1
            )
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (row.q1 - iqr_margin, row.q3 + iqr_margin)
        )
        assert row.outlier_count == sum(
            not row.lower_fence <= value <= row.upper_fence for value in values
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for period, *key in _read_complete_records(
        data_dir, "period, location, sectorid, fueltypeid"
    ):
        keys_by_period[period].append(tuple(key))
        keys_by_period["total"].append(tuple(key))
    rows = approx_distinct_members(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(keys_by_period)
    for row in rows:
        keys = keys_by_period[row.period]
        assert row.row_count == len(keys)
        assert row.area_count == pytest.approx(
            len({key[0] for key in keys}), rel=0.05, abs=2
        )
        assert row.series_count == pytest.approx(len(set(keys)), rel=0.05, abs=2)
