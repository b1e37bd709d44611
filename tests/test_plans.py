"""Test the physical plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest
from pyspark.sql.functions import col, md5, when

from gridmart.jobs import JOBS, JOBS_BY_SUBJECT
from gridmart.plans.transform.electricity import filter_listed_economies
from tests.support import get_explain_output, settings

READING_JOBS = [
    job.__name__
    for subject in ("transform", "quality", "marts", "reports", "studies")
    for job in JOBS_BY_SUBJECT[subject]
    if "out_dir" not in inspect.signature(job).parameters
]
AUTO_BROADCAST_DISABLED = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan(spark, empty_dir):
    """Yield a helper that returns a job's physical plan with automatic broadcast joins disabled."""
    with settings(spark, AUTO_BROADCAST_DISABLED):
        yield lambda name: get_explain_output(JOBS[name](spark, empty_dir))


@pytest.mark.parametrize("name", READING_JOBS)
def test_no_cross_join_python_udf_or_unpartitioned_window(plan, name):
    plan_text = plan(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("monthly_fx_vs_price", 0),
        ("indicator_file_manifest", 0),
        ("revenue_share_by_sector", 1),
        ("monthly_percent_changes", 1),
        ("zscore_heatmap", 1),
        ("anomaly_window_test", 1),
        ("measure_correlation_matrix", 1),
        ("rolling_price_cpi_correlation", 1),
        ("retail_cube", 2),
        ("price_cpi_diagnostics", 1),
        ("mix_shift_test", 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan(name))) == shuffles


def test_reports_use_predicate_pushdown_and_column_pruning(plan):
    scan = plan("monthly_price_vs_cpi").split("PushedFilters")[1]
    assert (
        "GreaterThanOrEqual(period,2022-01)" in scan
        and "EqualTo(sector_id,IND)" in scan
    )
    assert (
        "struct<period:string,sector_id:string,price_cents_kwh:double,cpi_pct_yoy:double>"
        in scan
    )


def test_year_filter_is_pushed_down_as_period_range(plan):
    assert (
        "GreaterThanOrEqual(period,2022-01), LessThanOrEqual(period,2022-12)"
        in plan("cube_slice_drilldown")
    )


def test_facts_are_partially_aggregated_before_shuffle_and_parsed_once(plan):
    plan_text = plan("build_fact_generation")
    assert "partial_min_by" in plan_text and "SortAggregate" not in plan_text
    assert len(re.findall(r"RLIKE\(period", plan_text)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "build_fact_retail",
        "build_fact_macro",
        "clean_retail_records",
        "macro_cube",
        "cpi_by_region",
    ],
)
def test_unbounded_lookup_tables_have_no_broadcast_hint(plan, name):
    assert "Broadcast" not in plan(name)


def test_economies_join_splits_skewed_partition(spark):
    country_code = when(col("id") % 3 == 0, "US").otherwise(
        (col("id") % 500).cast("string")
    )
    records_df = spark.range(60_000, numPartitions=8).select(
        country_code.alias("country_code"), md5(col("id").cast("string")).alias("x")
    )
    economies_df = spark.range(500).select(country_code.alias("country_code"))
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, AUTO_BROADCAST_DISABLED | skew_join_conf):
        filtered_df = filter_listed_economies(records_df, economies_df)
        filtered_df.collect()
        assert "skew=true" in get_explain_output(filtered_df)
