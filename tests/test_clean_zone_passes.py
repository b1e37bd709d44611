"""Test that analysis tables are computed once, with row counts collected during the write."""

import pytest
from pyspark.sql.functions import raise_error

from gridmart.plans.transform.zones import build_clean_zone
from gridmart.sources import csv_zone
from gridmart.sources.csv_zone import read_csv, read_external_csv

TABLES = (
    "dim_country",
    "dim_fuel_type",
    "dim_sector",
    "dim_time",
    "fact_retail",
    "generation",
    "indicators",
)


@pytest.mark.parametrize("inputs", ["awkward_dir", "empty_dir"])
def test_manifest_counts_rows_without_rereading_output(
    spark, request, inputs, tmp_path, monkeypatch
):
    def failing_read_csv(*args):
        return read_csv(*args).where(
            raise_error("a written table was read back").isNull()
        )

    monkeypatch.setattr(csv_zone, "read_csv", failing_read_csv)
    build_clean_zone(spark, request.getfixturevalue(inputs), str(tmp_path))
    manifest = read_external_csv(spark, f"{tmp_path}/analysis/manifest").collect()
    expected_counts = {
        name: read_external_csv(spark, f"{tmp_path}/analysis/{name}").count()
        for name in TABLES
    }
    assert {row.table_name: int(row.row_count) for row in manifest} == expected_counts
