"""The incremental jobs end in the same tables however the records are cut into batches, stopped or replayed."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridmart.plans.load.loader import adopt_stored_tables, get_warehouse
from gridmart.schema import (
    API_PAGES,
    ECONOMIES,
    FUEL_CODES,
    GENERATION_RECORDS,
    INDICATOR_RECORDS,
    RETAIL_RECORDS,
)
from gridmart.sources.warehouse import Draft
from gridmart.streaming.facts import (
    AlreadyLoaded,
    stream_macro_facts,
    stream_retail_facts,
    stream_retail_view,
)
from gridmart.streaming.pages import BAD_PAGES, STAGED_RECORDS, stream_page_ingest
from tests import awkward
from tests.support import arrow_table, assert_matches_sql


class LandingDirectory:
    """An input folder in which files of one table land one by one, beside the lists of another folder."""

    def __init__(self, folder: Path, spec, lists_from: str):
        self.spec = spec
        self.data_dir = str(folder / "in")
        self.out_dir = str(folder / "out")
        self.table = folder / "in" / f"{spec.name}.parquet"
        self.table.mkdir(parents=True)
        for name in (f"{ECONOMIES.name}.parquet", f"{FUEL_CODES.name}.parquet"):
            Path(self.data_dir, name).write_bytes(Path(lists_from, name).read_bytes())

    def land(self, rows) -> Path:
        path = self.table / f"{len(list(self.table.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.spec, rows), path)
        return path


def _each_page_is_staged_once(result, warehouse):
    days = result.collect()
    assert warehouse.read(BAD_PAGES).count() == sum(day.bad_pages for day in days) > 0
    for route, table in STAGED_RECORDS.items():
        places = warehouse.read(table).select("page_id", "position").collect()
        assert (
            len(set(places))
            == len(places)
            == sum(day.record_count for day in days if day.route == route.name)
        )


@pytest.mark.parametrize(
    ("job", "spec", "further_check"),
    [
        (stream_retail_view, RETAIL_RECORDS, None),
        (stream_macro_facts, INDICATOR_RECORDS, None),
        (stream_page_ingest, API_PAGES, _each_page_is_staged_once),
    ],
)
def test_batches_stops_and_replays_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job, spec, further_check
):
    rows = pq.read_table(f"{awkward_dir}/{spec.name}.parquet").to_pylist()
    random.Random(7).shuffle(rows)
    landing = LandingDirectory(tmp_path, spec, awkward_dir)
    publish = Draft.publish

    def stop_before_publishing(draft):
        raise RuntimeError("stopped")

    def stop_after_publishing(draft):
        publish(draft)
        raise RuntimeError("stopped")

    landing.land(rows[: len(rows) // 2])
    for stop in (stop_before_publishing, stop_after_publishing):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Draft, "publish", stop)
            job(spark, landing.data_dir, landing.out_dir)
    landing.land(rows[len(rows) // 3 : -8])
    landing.land(rows[-8:])
    result = job(spark, landing.data_dir, landing.out_dir, files_per_batch=1)

    assert_matches_sql(result, job.__name__, awkward_dir)
    warehouse = get_warehouse(spark, landing.out_dir)
    if further_check:
        further_check(result, warehouse.current())
    job(spark, landing.data_dir, landing.out_dir)
    assert warehouse.current().version == 4


def test_revised_gdp_reaches_all_later_months_even_from_a_very_late_file(
    spark, awkward_dir, tmp_path
):
    def figure(record_id, indicator, label, value, day):
        landed_at = awkward.LANDED_AT.replace(day=day)
        return dict(
            zip(
                INDICATOR_RECORDS.columns,
                (record_id, indicator, label, "Homeland", value, landed_at),
            )
        )

    def gdp_by_month():
        fact = stream_macro_facts(spark, landing.data_dir, landing.out_dir).orderBy(
            "period"
        )
        return [row.gdp_current_usd_mn for row in fact.collect()]

    landing = LandingDirectory(tmp_path, INDICATOR_RECORDS, awkward_dir)
    months = [
        figure(at, "cpi", label, "1", 5)
        for at, label in enumerate(["2022M06", "2023M06", "2024M06"])
    ]
    landing.land(
        [
            *months,
            figure(10, "gdp", "2022", "100", 5),
            figure(11, "gdp", "2023", "200", 5),
        ]
    )
    assert gdp_by_month() == [100.0, 200.0, 200.0]
    late = landing.land(
        [figure(12, "gdp", "2023", "..", 6), figure(13, "gdp", "2022", "50", 4)]
    )
    os.utime(late, (1e9, 1e9))
    assert gdp_by_month() == [100.0, 100.0, 100.0]


@pytest.mark.parametrize("job", [stream_macro_facts, stream_retail_facts])
def test_macro_figures_are_not_streamed_into_a_loaded_fact(
    spark, awkward_dir, tmp_path, job
):
    adopt_stored_tables(get_warehouse(spark, str(tmp_path)), awkward_dir)
    with pytest.raises(AlreadyLoaded):
        job(spark, awkward_dir, str(tmp_path))
