"""Test that a batch is not reshuffled after it is built. All records are synthetic."""

import re

import pytest

from gridmart.operators import constraints
from gridmart.operators.constraints import ConstraintViolation, count_violations
from gridmart.operators.merge import differences
from gridmart.plans.load import preview
from gridmart.plans.load.facts import load_warehouse
from gridmart.plans.load.loader import get_warehouse
from gridmart.schema import FACT_GENERATION, FACT_RETAIL
from tests.support import assert_rows_equal, get_explain_output, settings, write_inputs

ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
ECONOMIES = [{"country_code": "A", "country_name": "Aland"}]


@pytest.fixture(params=[-1, "10m"], ids=["long_lists", "short_lists"])
def lists_of_any_size(request, spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def _count_hash_shuffles(df):
    """Count hash-partitioning exchanges in the query plan, excluding those under cached relations."""
    shuffle_count, cache_depth = 0, None
    for line in get_explain_output(df).splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        if cache_depth is None or depth <= cache_depth:
            cache_depth = depth if "InMemoryRelation" in line else None
            shuffle_count += "Exchange hashpartitioning" in line
    return shuffle_count


def _get_persisted_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs().keys())


def _make_retail_record(record_id, price, **overrides):
    return {
        "record_id": record_id,
        "period": "2022-01",
        "stateid": "A",
        "sectorid": "RES",
        "price": price,
    } | overrides


def _make_stored_retail_row(price, **overrides):
    key = {"period": "2022-01", "sector_id": "RES", "country_code": "A"}
    return key | {"time_id": 1, "year": 2022, "price_cents_kwh": price} | overrides


def test_preview_shuffles_only_stored_rows(
    spark, awkward_dir, lists_of_any_size, monkeypatch
):
    shuffle_counts = {}

    def spy_differences(old_df, new_df, keys):
        diff_df = differences(old_df, new_df, keys)
        shuffle_counts[keys] = _count_hash_shuffles(diff_df)
        return diff_df

    monkeypatch.setattr(preview, "differences", spy_differences)
    preview.preview_load_changes(spark, awkward_dir)
    assert (shuffle_counts[FACT_RETAIL.key], shuffle_counts[FACT_GENERATION.key]) == (
        1,
        1,
    )


def test_preview_reports_null_and_duplicate_stored_keys_separately(
    spark, lists_of_any_size, tmp_path
):
    records = [
        _make_retail_record(1, "5"),
        _make_retail_record(1, "5"),
        _make_retail_record(2, "6"),
        _make_retail_record(3, "7", stateid=None),
    ]
    records += [
        _make_retail_record(4, None, sectorid="COM"),
        _make_retail_record(5, "8", sectorid="IND"),
        _make_retail_record(6, "9", period=None),
    ]
    stored_rows = [
        _make_stored_retail_row(5.0),
        _make_stored_retail_row(6.0),
        _make_stored_retail_row(6.0),
        _make_stored_retail_row(None, sector_id="COM"),
        _make_stored_retail_row(1.0, period="2022-02"),
    ]
    stored_rows += [_make_stored_retail_row(7.0, country_code=None)] * 2 + [
        _make_stored_retail_row(8.0, sector_id=None),
        _make_stored_retail_row(9.0, period=None),
    ]
    data_dir = write_inputs(
        tmp_path, economies=ECONOMIES, retail_records=records, stored_retail=stored_rows
    )
    expected = [
        ("A", "RES", "revised", "price_cents_kwh"),
        (None, "RES", "removed", None),
    ] * 2
    expected += [("A", "", "removed", None), ("A", "IND", "added", None)]
    assert_rows_equal(
        preview.preview_load_changes(spark, data_dir),
        [("fact_retail", "2022-01", *row) for row in expected],
    )


def test_preview_does_not_leak_cached_data_or_settings(spark, tmp_path):
    initial_state = _get_persisted_rdd_ids(spark), spark.conf.get(ALL_JOIN_KEYS_SETTING)
    for sector in ("RES", "COM"):
        data_dir = write_inputs(
            tmp_path,
            economies=ECONOMIES,
            retail_records=[_make_retail_record(1, "5", sectorid=sector)],
        )
        assert_rows_equal(
            preview.preview_load_changes(spark, data_dir).select("member", "change"),
            [(sector, "added")],
        )
    assert (
        _get_persisted_rdd_ids(spark) <= initial_state[0]
        and spark.conf.get(ALL_JOIN_KEYS_SETTING) == initial_state[1]
    )


def test_load_checks_for_duplicate_keys_without_a_shuffle(
    spark, lists_of_any_size, tmp_path, monkeypatch
):
    shuffle_counts = {}

    def spy_count_violations(df, spec):
        violations_df = count_violations(df, spec)
        shuffle_counts[spec.name] = _count_hash_shuffles(violations_df)
        return violations_df

    monkeypatch.setattr(constraints, "count_violations", spy_count_violations)
    records = [
        _make_retail_record(1, "5"),
        _make_retail_record(1, "5"),
        _make_retail_record(2, "6"),
        _make_retail_record(3, "7", stateid=None),
    ]
    records += [
        _make_retail_record(4, None, sectorid="COM"),
        _make_retail_record(5, "8", sectorid=None),
        _make_retail_record(6, "9", period=None),
    ]
    generation_records = [
        {
            "record_id": 1,
            "period": "2022-01",
            "location": "A",
            "sectorid": "1",
            "fueltypeid": "NG",
        }
    ] * 2
    stored_rows = [
        _make_stored_retail_row(6.0),
        _make_stored_retail_row(6.0),
        _make_stored_retail_row(7.0, country_code=None),
        _make_stored_retail_row(1.0, period="2022-02"),
    ]
    data_dir = write_inputs(
        tmp_path,
        economies=ECONOMIES,
        retail_records=records,
        generation_records=generation_records,
        stored_retail=stored_rows,
    )
    fact_summary_df = load_warehouse(spark, data_dir).where("table_name LIKE 'fact%'")
    assert_rows_equal(
        fact_summary_df,
        [
            ("fact_retail", 4, 2, 3, 3),
            ("fact_generation", 0, 1, 0, 1),
            ("fact_macro", 0, 0, 0, 0),
        ],
    )
    assert (shuffle_counts[FACT_RETAIL.name], shuffle_counts[FACT_GENERATION.name]) == (
        0,
        0,
    )


def test_duplicate_key_aborts_load_without_leaking_cached_data(spark, tmp_path):
    tables = {
        "economies": ECONOMIES * 2,
        "retail_records": [_make_retail_record(1, "5")],
        "stored_retail": [_make_stored_retail_row(6.0)],
    }
    data_dir = write_inputs(tmp_path / "in", **tables)
    out_dir = str(tmp_path / "out")
    initial_rdd_ids = _get_persisted_rdd_ids(spark)
    with pytest.raises(
        ConstraintViolation, match="fact_retail: duplicate_key in 1 rows"
    ):
        load_warehouse(spark, data_dir, out_dir)
    assert_rows_equal(
        get_warehouse(spark, out_dir)
        .current()
        .read(FACT_RETAIL)
        .select("price_cents_kwh"),
        [(6.0,)],
    )
    assert _get_persisted_rdd_ids(spark) <= initial_rdd_ids
