"""Tests for reading and writing many small text files: partition layout, exact content and read task count."""

import uuid

import pytest

from gridmart.plans.ingest.workbooks import (
    convert_workbooks_to_csv,
    read_converted_files,
)
from gridmart.sources import storage
from gridmart.sources.text_files import read_text_files, write_text_files
from tests import awkward
from tests.support import assert_rows_equal, write_inputs

KEY_SCHEMA = "kind string, file_id bigint"
LINE_SCHEMA = f"{KEY_SCHEMA}, place int, line string"


@pytest.fixture(params=["mounted", "other store"])
def folder(request, spark, tmp_path):
    if request.param == "mounted":
        return f"file://{tmp_path}/with space"
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./zone", f"file://{tmp_path}"
    )
    assert storage.mounted_path(spark, f"viewfs://{mount_table}/zone") is None
    return f"viewfs://{mount_table}/zone/files"


def test_files_round_trip_and_are_overwritten_on_rerun(spark, frame, folder):
    def write(rows):
        write_text_files(frame(LINE_SCHEMA, rows), folder, ["kind", "file_id"], "place")

    kinds = ["cpi", "../a=b %41+", None]
    write([("earlier", 1, 1, "gone"), ("cpi", 7, 1, "gone")])
    write(
        (kind, -1, line_num, line)
        for kind in kinds
        for line_num, line in ((10, '"a\r\nb"'), (2, "Côte"), (3, ""))
    )
    expected = [('Côte\n\n"a\r\nb"\n', kind, -1) for kind in kinds]
    assert_rows_equal(read_text_files(spark, folder, KEY_SCHEMA), expected)
    assert_rows_equal(
        spark.read.schema(f"content string, {KEY_SCHEMA}").text(folder, wholetext=True),
        expected,
    )
    write([])
    assert read_text_files(spark, folder, KEY_SCHEMA).collect() == []


def test_reading_converted_workbooks_uses_far_fewer_tasks_than_files(spark, tmp_path):
    content = awkward.make_workbook({"monthly": [[None, "Homeland"], ["2022M01", 3]]})
    workbooks = [
        {"file_id": i, "indicator": "cpi", "layout": "period_rows", "content": content}
        for i in range(300)
    ]
    data_dir = write_inputs(
        tmp_path / "in", workbook_files=workbooks, economies=awkward.economies(["US"])
    )
    convert_workbooks_to_csv(spark, data_dir, str(tmp_path))

    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "reading")
    try:
        files = read_converted_files(spark, str(tmp_path)).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(
        files, [("period_raw,Homeland\n2022M01,3\n", "cpi", i) for i in range(300)]
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("reading")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in filter(None, map(tracker.getStageInfo, stage_ids))
        )
        < 150
    )
