"""Test ordering and ranking operators on large groups forced across multiple partitions."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from gridmart.operators.joins import attach_summary, find_hot_keys, salted_join
from gridmart.operators.ordering import RangePartitionedTable, number_rows
from gridmart.operators.profiling import get_first_records, rank_members_by_count
from tests.support import assert_rows_equal, settings

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_rows_are_numbered_without_gaps(frame):
    keys = random.Random(1).sample(range(-(10**12), 10**12), 500)
    numbered_df = number_rows(
        frame("k bigint", [(key,) for key in keys]), [desc("k")], "id", start=7
    )
    assert_rows_equal(numbered_df, enumerate(sorted(keys, reverse=True), start=7))


def test_running_totals_accumulate_across_range_partitions(frame):
    rng = random.Random(2)
    groups = {
        name: [rng.randrange(5) for _ in range(size)]
        for name, size in {"hot": 400, None: 150, "a": 1, "z": 9}.items()
    }
    df = frame(
        "g string, at int, x int",
        [(g, i, x) for g, values in groups.items() for i, x in enumerate(values)],
    )
    partitioned_table = RangePartitionedTable(df, ["g"], "at")
    assert partitioned_table.count > 4
    assert_rows_equal(
        partitioned_table.running_totals(["x"]),
        [
            (g, i, x, sum(values[:i]), sum(values))
            for g, values in groups.items()
            for i, x in enumerate(values)
        ],
    )


def test_tied_rows_are_distributed_across_range_partitions(spark):
    tied_df = spark.range(800, numPartitions=8).selectExpr(
        "id div 800 AS g", "id div 800 AS at", "1 AS x"
    )
    numbered_df = number_rows(tied_df, ["at"], "before", start=0)
    totals_df = (
        RangePartitionedTable(tied_df, ["g"], "at")
        .running_totals(["x"])
        .withColumnRenamed("x_before", "before")
    )
    for result_df in (numbered_df, totals_df):
        rows = result_df.select("before", spark_partition_id().alias("task")).collect()
        assert sorted(row.before for row in rows) == list(range(800))
        assert len({row.task for row in rows}) >= 4


@pytest.mark.parametrize("broadcast_groups", [2, 100])
def test_summary_joins_to_all_rows_with_partial_or_full_broadcast(
    frame, broadcast_groups
):
    group_sizes = {"hot": 50, None: 3, "a": 3, "b": 3, "c": 1}
    df = frame(
        "g string, at int",
        [(g, i) for g, size in group_sizes.items() for i in range(size)],
    )
    joined_df = attach_summary(
        df, df.groupBy("g").count(), ["g"], "count", broadcast_groups
    )
    assert_rows_equal(
        joined_df,
        [(g, i, size) for g, size in group_sizes.items() for i in range(size)],
    )


def test_members_rank_by_count_and_then_by_code_point(frame):
    counts = {
        ("d", f"{letter}{i}"): i % 3 + 1 for letter in "Zaé" for i in range(30)
    } | {("e", "only"): 2}
    df = frame(
        "d string, m string",
        [key for key, count in counts.items() for _ in range(count)] + [("e", None)],
    )
    ranked_keys = sorted(counts, key=lambda key: (key[0], -counts[key], key[1]))
    expected = []
    for _, keys in itertools.groupby(ranked_keys, key=lambda key: key[0]):
        keys = list(keys)
        expected += [
            (*key, counts[key], rank, len(keys))
            for rank, key in enumerate(keys, start=1)
        ]
    assert_rows_equal(rank_members_by_count(df, ["d"], "m"), expected)


def test_get_first_records_deduplicates_rows(frame):
    df = frame(
        "g string, id bigint",
        [("big", 5)] * 300 + [("big", i) for i in range(6, 900)] + [("small", 9)] * 2,
    )
    expected = [
        ("big", 5, 1194, 1),
        ("big", 6, 1194, 2),
        ("big", 7, 1194, 3),
        ("small", 9, 2, 1),
    ]
    assert_rows_equal(get_first_records(df, ["g"], "id", 3), expected)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, frame):
    keys = ["hot"] * 2000 + [f"k{i % 400}" for i in range(4000)]
    df = frame("id int, k string", enumerate(keys))
    lookup_df = frame("k string, x string", [(k, k) for k in set(keys)])
    assert find_hot_keys(df, "k") == {"hot": pytest.approx(1 / 3)}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = salted_join(
            df, lookup_df, "k", find_hot_keys(df, "k"), spread_by="id"
        )
        assert_rows_equal(joined_df, [(key, i, key) for i, key in enumerate(keys)])
        assert (
            max(
                size
                for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
            )
            < 1500
        )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = number_rows(
        spark.range(5000, numPartitions=4), [col("id") % 3], "number"
    )
    before = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(numbered_df.where("id >= 0").collect()) == before
    assert [row.number for row in before] == list(range(1, 5001))
