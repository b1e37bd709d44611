"""Tests for the deduplication, reshape, window, merge and cube operators on small handwritten tables."""

import pytest
from pyspark.errors import PySparkException

from gridmart.functions.periods import Calendar
from gridmart.operators.columns import standardize_columns
from gridmart.operators.constraints import TableSpec, count_violations
from gridmart.operators.cube import Cube, DimensionLookup, mean, row_count, total
from gridmart.operators.dedup import deduplicate_ignoring_id, keep_first, keep_last
from gridmart.operators.merge import upsert, upsert_with_ids
from gridmart.operators.profiling import (
    inferred_types,
    compute_mean_imbalance,
    compute_total_imbalance,
)
from gridmart.operators.reshape import fill_missing_months, pivot_wide, union_by_name
from gridmart.operators.series import SeriesWindow, peak_period
from tests.support import assert_rows_equal


def test_keep_first_and_keep_last_preserve_nulls(frame):
    df = frame(
        "k string, a int, b int, x double",
        [(None, 1, 2, None), (None, 2, 1, 5.0), (None, 2, 3, None)],
    )
    assert_rows_equal(keep_first(df, ["k"], ["b"]), [(None, 2, 1, 5.0)])
    assert_rows_equal(keep_first(df, ["k"], ["a", "b"]), [(None, 1, 2, None)])
    assert_rows_equal(keep_last(df, ["k"], ["b"]), [(None, 2, 3, None)])


def test_deduplicate_keeps_lowest_id(frame):
    assert_rows_equal(
        deduplicate_ignoring_id(
            frame("id int, x int", [(3, None), (2, None), (1, 7)]), "id"
        ),
        [(2, None), (1, 7)],
    )


def test_union_aligns_columns_by_name(frame):
    assert_rows_equal(
        union_by_name([frame("a int, b int", [(1, 2)]), frame("b int", [(2,), (2,)])]),
        [(1, 2)] + [(None, 2)] * 2,
    )


def test_standardize_columns_trims_renames_and_adds_missing(frame):
    df = standardize_columns(
        frame("` b ` string, extra string, Old string", [("b", "x", "a")]),
        {"Old": "a"},
        "abc",
    )
    assert (df.columns, df.collect()) == (["a", "b", "c"], [("a", "b", None)])


def test_pivot_rejects_multiple_values_per_cell(frame):
    rows = [("a", "x", 1), ("b", "other", 2)]
    assert_rows_equal(
        pivot_wide(
            frame("k string, c string, v int", rows), ["k"], "c", {"x": "x"}, "v"
        ),
        [("a", 1), ("b", None)],
    )
    with pytest.raises(PySparkException, match="more than one value"):
        pivot_wide(
            frame("k string, c string, v int", rows * 2), ["k"], "c", {"x": "x"}, "v"
        ).collect()


def test_missing_months_are_added_with_null_values(frame):
    df = frame(
        "k string, period string, x int", [("a", "2022-02", 5), ("a", "2021-12", 9)]
    )
    filled_df = fill_missing_months(df, ["k"], "x", Calendar("2022-01", "2022-03"))
    assert_rows_equal(
        filled_df, [("a", "2022-01", None), ("a", "2022-02", 5), ("a", "2022-03", None)]
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (lambda series: series.forward_fill("x"), [None, 2.0, 2.0, 0.0, 4.0, 2.0]),
        (
            lambda series: series.last_known_before("x"),
            [None, None, 2.0, 2.0, 0.0, 4.0],
        ),
        (lambda series: series.mean_filled("x"), [2.0, 2.0, 2.0, 0.0, 4.0, 2.0]),
        (
            lambda series: series.percent_change("x"),
            [None, None, None, None, None, -50.0],
        ),
        (lambda series: series.previous("x"), [None, None, 2.0, None, 0.0, 4.0]),
        (lambda series: series.prior("x"), [None, None, 2.0, None, 0.0, None]),
        (
            lambda series: series.rolling_deviation("x", 3),
            [None, None, None, None, None, 2.0],
        ),
        (
            lambda series: series.is_among_highest("x", 2),
            [False, True, False, False, True, False],
        ),
    ],
)
def test_series_expressions(frame, expression, expected):
    values = zip([1, 2, 3, 4, 5, 7], [None, 2.0, None, 0.0, 4.0, 2.0])
    df = frame(
        "k string, at int, x double",
        [("a", *value) for value in values] + [("other", 0, 99.0)],
    )
    result_df = (
        df.withColumn("y", expression(SeriesWindow(["k"], "at")))
        .where("at > 0")
        .orderBy("at")
    )
    assert [row.y for row in result_df.collect()] == expected


def test_ties_use_average_rank_and_earliest_peak_period(frame):
    df = frame(
        "k int, period string, x double", [(1, "c", 5.0), (1, "b", 5.0), (1, "a", 1.0)]
    )
    assert_rows_equal(
        df.select("period", SeriesWindow(["k"]).average_rank("x")),
        [("a", 1.0), ("b", 2.5), ("c", 2.5)],
    )
    assert df.agg(peak_period("x")).first()[0] == "b"


def test_infers_widest_type_per_column(frame):
    df = frame(
        "a string, b string, c string, d string",
        [("NA", " 01", "1", "1"), (None, "", "2e3", "NM")],
    )
    types_df = inferred_types(df, [], list("abcd")).drop("row_count")
    assert_rows_equal(
        types_df, [("a", "empty"), ("b", "integer"), ("c", "decimal"), ("d", "text")]
    )


def test_imbalance_is_infinite_unless_minimum_is_positive(frame):
    df = frame(
        "g string, m string, x double",
        [("p", "a", 1.0), ("p", "b", 3.0), ("z", "c", 0.0), ("n", "d", None)],
    )
    inf = float("inf")
    assert_rows_equal(
        compute_total_imbalance(df.where("g = 'p'"), "m", "x"),
        [("a", 1.0, 25.0, 1.0), ("b", 3.0, 75.0, 3.0)],
    )
    assert_rows_equal(
        compute_total_imbalance(df, "g", "x"),
        [("p", 4.0, 100.0, inf), ("z", 0.0, 0.0, inf), ("n", 0.0, 0.0, inf)],
    )
    expected = [
        ("p", "a", 1.0, 3.0),
        ("p", "b", 3.0, 3.0),
        ("z", "c", 0.0, inf),
        ("n", "d", None, None),
    ]
    assert_rows_equal(compute_mean_imbalance(df, ["g"], "m", "x"), expected)


def test_upsert_overwrites_with_nulls(frame):
    target_df = frame("k int, x string", [(1, "a"), (2, "b")])
    source_df = frame("k int, x string", [(2, None), (3, "c")])
    assert_rows_equal(
        upsert(target_df, source_df, ["k"]),
        [(1, "a", "kept"), (2, None, "updated"), (3, "c", "inserted")],
    )


def test_upsert_preserves_target_ids_and_ignores_source_ids(frame):
    target_df = frame("id bigint, k string, x int", [(4, "old", 1), (9, "gone", 1)])
    source_df = frame("id bigint, k string, x int", [(1, "old", 2), (4, "new", 2)])
    expected = [
        (4, "old", 2, "updated"),
        (9, "gone", 1, "kept"),
        (10, "new", 2, "inserted"),
    ]
    assert_rows_equal(upsert_with_ids(target_df, source_df, ["k"], "id"), expected)


def test_counts_violations_for_every_constraint(frame):
    spec = TableSpec(
        "t",
        {"id": "int", "k": "string"},
        ("k",),
        "id",
        lengths={"k": 2},
        patterns={"k": "[a-z]*"},
    )
    df = frame(
        spec.ddl,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (None, None),
            (None, None),
            (3, "LONG"),
            (4, ""),
        ],
    )
    counts = dict(count_violations(df, spec).drop("table_name").collect())
    assert counts == {
        "id_null": 2,
        "k_null": 2,
        "k_length": 1,
        "k_format": 1,
        "duplicate_key": 2,
        "duplicate_id": 1,
    }


@pytest.fixture
def cube(frame):
    facts = [
        ("a", "RES", 1.0),
        ("a", "COM", 2.0),
        ("a", "ALL", 3.0),
        ("b", "RES", 9.0),
        ("c", "RES", None),
    ]
    return Cube(
        facts=frame("code string, sector string, x double", facts),
        hierarchies={"place": ("region", "code"), "sector": ("sector",)},
        measures={"rows": row_count(), "mean": mean("x"), "sum": total("x")},
        lookup=DimensionLookup(
            lambda: frame("code string, region string", [("a", "N"), ("b", "N")]),
            "code",
            {"region": "?"},
        ),
        total_members={"sector": "ALL"},
    )


def test_subtotals_aggregate_fact_rows_and_exclude_total_member(cube):
    result_df = cube.query(["region"], ["rows", "mean", "sum"], totals=["place"])
    assert_rows_equal(
        result_df, [("N", 3, 4.0, 12.0), ("?", 1, None, None), (None, 4, 4.0, 12.0)]
    )
    assert_rows_equal(
        cube.query(["sector"], ["sum"], totals=["sector"]),
        [("RES", 10.0), ("COM", 2.0), ("ALL", 3.0), (None, 12.0)],
    )


def test_cube_filters_on_ungrouped_levels(cube):
    assert_rows_equal(
        cube.query([], ["sum"], where={"region": ["N"], "sector": ["RES"]}), [(10.0,)]
    )
    assert_rows_equal(
        cube.query(["code"], ["sum"], where={"sector": ["ALL"]}), [("a", 3.0)]
    )
    assert_rows_equal(cube.query([], ["sum"], where={"code": ["nowhere"]}), [])


def test_cube_rejects_unknown_levels_and_measures(cube):
    with pytest.raises(ValueError, match="'colour', 'median'"):
        cube.query(["colour"], ["median"])
