"""Test shared folder resolution, concurrent actions and the CLI."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridmart.cli import main, parse_options, sort_rows
from gridmart.functions.periods import Calendar
from gridmart.jobs import JOBS
from gridmart.runtime import (
    SHARED_FOLDER_SETTING,
    resolve_output_folder,
    run_concurrently,
)


def _make_fake_cluster_session(conf):
    """Create a fake cluster SparkSession that records its checkpoint directory."""
    state = {}
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: state.get("folder"),
        setCheckpointDir=lambda folder: state.update(folder=folder),
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_shared_folder():
    spark = _make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///scratch"})
    assert resolve_output_folder(spark, None).startswith("hdfs:///scratch/")
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///scratch"


def test_all_concurrent_actions_finish_before_error_is_raised(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise ValueError("first")

    with pytest.raises(ValueError, match="first"):
        run_concurrently(
            spark, {"fails": fail, "waits": lambda: finished.append(failed.wait(10))}
        )
    assert finished == [True]


def test_options_are_parsed_by_type():
    options = parse_options(
        JOBS["anomaly_window_test"], ["window=2023-01:2023-03", "limit=2.5"]
    )
    assert options == {"window": Calendar("2023-01", "2023-03"), "limit": 2.5}
    assert parse_options(JOBS["price_production_all"], ["home=123"]) == {"home": "123"}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["macro_cube", "--out", "somewhere"], "no option 'out_dir'"),
        (["iqr_outliers", "--set", "factor=wide"], "not JSON"),
        (["land_workbooks"], "needs --set for paths"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", "--data", "anywhere", *arguments])
    assert complaint in capsys.readouterr().err


def test_nulls_sort_last_in_both_directions(frame):
    df = frame("a int, b int", [(None, 1), (1, None), (1, 2), (1, 3)])
    assert sort_rows(df, "a, b:desc").collect() == [
        (1, 3),
        (1, 2),
        (1, None),
        (None, 1),
    ]


def test_every_job_is_listed_and_described(capsys):
    main(["list"])
    main(["describe", "daily_warehouse_run"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in JOBS) and "out_dir" in stdout


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if name not in readme] == []


def test_save_option_writes_all_rows(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "monthly_price_vs_cpi",
            "--data",
            sample_dir,
            "--set",
            "sector=RES",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert [
        row.sector_name
        for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ] == ["Residential"] * 36
