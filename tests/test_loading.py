"""Test that warehouse loads are atomic and idempotent, and that load jobs write the expected outputs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error
from gridmart.operators.constraints import ConstraintViolation
from gridmart.plans.load import daily
from gridmart.plans.load.admission import check_load_constraints
from gridmart.plans.load.daily import daily_warehouse_run
from gridmart.plans.load.dimensions import upsert_country_dimension
from gridmart.plans.load.loader import load_tables, get_warehouse
from gridmart.schema import (
    DIM_COUNTRY,
    DIM_SECTOR,
    DIMENSIONS,
    FACT_MACRO,
    FACTS,
    GENERATION_VIEW,
    RETAIL_VIEW,
)
from gridmart.sources.csv_zone import read_external_csv
from gridmart.sources.warehouse import ConcurrentLoadError, Warehouse
from tests import awkward
from tests.support import (
    arrow_table,
    assert_rows_equal,
    get_explain_output,
    write_inputs,
)


@pytest.fixture
def macro(spark):
    """Return a factory that builds a macro fact DataFrame from (period, country code, inflation) tuples."""
    columns = ("period", "country_code", "cpi_pct_yoy")
    return lambda *rows: spark.createDataFrame(
        arrow_table(FACT_MACRO, [dict(zip(columns, row)) for row in rows])
    )


@pytest.fixture
def warehouse(spark, frame, macro, tmp_path):
    """Create a warehouse with one sector, one macro fact row for January and two for February."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    fact_df = macro(("2022-01", "A", 1.0), ("2022-02", "A", 2.0), ("2022-02", "B", 3.0))
    load_tables(
        warehouse,
        {DIM_SECTOR: frame(DIM_SECTOR.ddl, [("RES", "old")]), FACT_MACRO: fact_df},
    )
    return warehouse


def _collect_tables(warehouse, specs=(DIM_SECTOR, FACT_MACRO)):
    snapshot = warehouse.current()
    return {
        spec.name: sorted(snapshot.read(spec).collect(), key=repr) for spec in specs
    }


def test_load_overwrites_only_partitions_in_batch(warehouse, macro):
    load = load_tables(warehouse, {FACT_MACRO: macro(("2022-02", "A", 9.0))})
    assert_rows_equal(
        load.after.read(FACT_MACRO).select("period", "cpi_pct_yoy"),
        [("2022-01", 1.0), ("2022-02", 9.0)],
    )
    assert load.replaced_periods(FACT_MACRO) == ["2022-02"]
    before, after = (
        snapshot.read(FACT_MACRO, ["2022-01"]).inputFiles()
        for snapshot in (load.before, load.after)
    )
    assert before == after
    assert load.before.read(FACT_MACRO).count() == 3


def test_empty_batch_leaves_tables_unchanged(warehouse, macro):
    before = _collect_tables(warehouse)
    load_tables(warehouse, {FACT_MACRO: macro()})
    assert _collect_tables(warehouse) == before


def test_period_filter_prunes_partitions(warehouse):
    plan = get_explain_output(
        warehouse.current().read(FACT_MACRO).where("period >= '2022-02'")
    )
    assert "2022-02" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


@pytest.mark.parametrize(
    ("rows", "rule"),
    [
        ([("2022-03", "A", 1.0)] * 2, "duplicate_key"),
        ([("2022-03", None, 1.0)], "code_null"),
        ([("..", "A", 1.0)], "format"),
    ],
)
def test_constraint_violation_aborts_load_before_any_write(
    warehouse, frame, macro, rows, rule
):
    with pytest.raises(ConstraintViolation, match=rule):
        load_tables(
            warehouse,
            {
                DIM_SECTOR: frame(DIM_SECTOR.ddl, [("RES", "new")]),
                FACT_MACRO: macro(*rows),
            },
        )
    assert (warehouse.begin().publish().version, warehouse.unused_folders()) == (2, [])


def test_failed_write_leaves_tables_unchanged(warehouse, frame, macro):
    before = _collect_tables(warehouse)
    failing_df = (
        macro(("2022-01", "A", 5.0))
        .repartition(2)
        .withColumn("country_name", raise_error("disk trouble"))
    )
    with pytest.raises(Exception, match="disk trouble"):
        load_tables(
            warehouse,
            {
                DIM_SECTOR: frame(DIM_SECTOR.ddl, [("RES", "new")]),
                FACT_MACRO: failing_df,
            },
        )
    assert _collect_tables(warehouse) == before
    warehouse.begin().publish()
    assert any(DIM_SECTOR.name in folder for folder in warehouse.unused_folders())


def test_unused_folders_excludes_active_loads_and_recent_versions(warehouse, frame):
    [old_folder] = warehouse.current().parts(DIM_SECTOR).values()
    transaction = warehouse.begin()
    transaction.overwrite(DIM_SECTOR, frame(DIM_SECTOR.ddl, [("RES", "new")]))
    assert warehouse.unused_folders(reading_hours=0) == []
    transaction.publish()
    assert warehouse.unused_folders() == []
    assert [
        Path(folder).name for folder in warehouse.unused_folders(reading_hours=0)
    ] == [old_folder]


def test_appended_parts_are_compacted(warehouse, frame):
    transaction = warehouse.begin()
    for i in range(17):
        transaction.append(DIM_SECTOR, frame(DIM_SECTOR.ddl, [(str(i), None)]))
    assert len(transaction.parts(DIM_SECTOR)) == 4
    assert_rows_equal(
        transaction.read(DIM_SECTOR),
        [("RES", "old"), *((str(i), None) for i in range(17))],
    )


def test_second_concurrent_commit_is_rejected(warehouse):
    first = warehouse.begin()
    second = warehouse.begin()
    first.publish()
    with pytest.raises(ConcurrentLoadError):
        second.publish()


def test_repeated_country_upsert_preserves_surrogate_keys(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        upsert_country_dimension(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert first_df.where("change = 'inserted'").count() == 1
    assert second_df.where("change = 'inserted'").count() == 0
    assert_rows_equal(
        get_warehouse(spark, str(tmp_path)).current().read(DIM_COUNTRY),
        DIM_COUNTRY.conform(first_df).collect(),
    )


def test_constraint_check_writes_only_valid_batches(spark, tmp_path):
    record = {
        "record_id": 1,
        "period": "2022-01",
        "stateid": "US",
        "location": "US",
        "sectorid": "1",
        "fueltypeid": "NG",
    }
    data_dir = write_inputs(
        tmp_path / "in", retail_records=[record], generation_records=[record] * 2
    )
    result_df = (
        check_load_constraints(spark, data_dir, str(tmp_path))
        .select("table_name", "loadable")
        .distinct()
    )
    assert_rows_equal(result_df, [("fact_retail", True), ("fact_generation", False)])
    assert [path.name for path in (tmp_path / "admitted").glob("[!._]*")] == [
        "fact_retail"
    ]


ALL_TABLES = (*DIMENSIONS, *FACTS, GENERATION_VIEW, RETAIL_VIEW)


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    """Run the daily pipeline once without interruption and return its input and output directories."""
    retail_record = {
        "period": "2022-2",
        "stateid": "US",
        "sectorid": "RES",
        "revenue": "4",
    }
    generation_record = {
        "period": "2022-02",
        "location": "AA",
        "sectorid": 1,
        "fueltypeid": "SUN",
        "generation": 8,
    }
    data_dir = write_inputs(
        tmp_path_factory.mktemp("day"),
        api_pages=[
            awkward.page(
                1, 1, 0, [retail_record, retail_record | {"period": "soon"}], 2
            ),
            awkward.page(2, 2, 0, [generation_record], 1, route="generation"),
        ],
        indicator_files=awkward.indicator_files(
            {
                "cpi": "period_raw,Homeland\n2022M02,3",
                "gdp": "period_raw,Homeland\n2022,7",
            }
        ),
        economies=awkward.economies(["US", "AA"]),
        fuel_codes=awkward.FUEL_CODES,
        stored_countries=[
            {"country_id": 40, "country_code": "US", "country_name": "Outdated"}
        ],
        stored_retail=[
            {"period": period, "sector_id": "COM", "country_code": "ZZ"}
            for period in ("2022-01", "2022-02")
        ],
    )
    out_dir = str(tmp_path_factory.mktemp("run"))
    daily_warehouse_run(spark, data_dir, out_dir)
    return data_dir, out_dir


def test_daily_run_populates_all_zones(spark, day):
    out_dir = Path(day[1])
    assert {"retail", "generation", "indicators"} <= {
        path.name for path in (out_dir / "staging").iterdir()
    }
    table_names = {spec.name for spec in DIMENSIONS + FACTS}
    assert {path.name for path in (out_dir / "clean").glob("[!._]*")} == {
        "set_aside",
        *table_names,
    }
    rejected_df = read_external_csv(spark, str(out_dir / "clean/set_aside/fact_retail"))
    assert_rows_equal(rejected_df.select("period", "reason"), [("soon", "bad_period")])

    snapshot = get_warehouse(spark, day[1]).current()
    assert_rows_equal(
        snapshot.read(DIM_COUNTRY).select("country_id", "country_name"),
        [(40, "Homeland"), (41, "Aria, Rep.")],
    )
    assert_rows_equal(
        snapshot.read(GENERATION_VIEW).select("fuel_name", "total_generation_mwh"),
        [("Solar", 8.0)],
    )
    view_df = snapshot.read(RETAIL_VIEW).select(
        "period", "sector_name", "total_revenue_usd_mn", "avg_cpi_pct_yoy"
    )
    assert_rows_equal(
        view_df,
        [("2022-01", "Commercial", None, None), ("2022-02", "Residential", 4.0, 3.0)],
    )


def test_interrupted_daily_run_recovers_on_rerun(spark, day, tmp_path, monkeypatch):
    def fail_step(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("load_tables", "refresh_views"):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(daily, step, fail_step)
            daily_warehouse_run(spark, day[0], str(tmp_path))
        assert not get_warehouse(spark, str(tmp_path)).current().has(RETAIL_VIEW)
    daily_warehouse_run(spark, day[0], str(tmp_path))
    recovered, baseline = (
        _collect_tables(get_warehouse(spark, out_dir), ALL_TABLES)
        for out_dir in (str(tmp_path), day[1])
    )
    assert recovered == baseline
