"""Validate uncleaned batches against the fact tables' key constraints."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridmart.model import CODE_LENGTH, PERIOD_LENGTH
from gridmart.operators.constraints import TableSpec, count_violations
from gridmart.operators.reshape import union_by_name
from gridmart.plans.transform.electricity import build_raw_batches
from gridmart.runtime import materialize
from gridmart.schema import GENERATION_RECORDS, RETAIL_RECORDS
from gridmart.sources.csv_zone import write_csv
from gridmart.sources.tables import read_table
from gridmart.sources.zones import claim_zone

log = logging.getLogger(__name__)

_KEY_LENGTHS = {"period": PERIOD_LENGTH, "area": CODE_LENGTH, "member": CODE_LENGTH}


def validate_and_write_batches(
    batches: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Validate all batches, write the valid ones to `<folder>/<name>` and return the violation counts.

    Each batch must have the key columns `period`, `area` and `member`.
    """
    key_columns = dict.fromkeys(_KEY_LENGTHS, "string")
    violation_counts = materialize(
        union_by_name(
            count_violations(
                batch,
                TableSpec(
                    name, key_columns, key=tuple(key_columns), lengths=_KEY_LENGTHS
                ),
            )
            for name, batch in batches.items()
        )
    )
    rejected_tables = {
        row.table_name
        for row in violation_counts.where(col("violations") > 0).collect()
    }
    for name, batch in batches.items():
        if name in rejected_tables:
            log.warning(
                "the batch for %s breaks the table's rules and is not written", name
            )
        else:
            write_csv(batch, f"{folder}/{name}")
    return violation_counts.withColumn(
        "loadable", ~col("table_name").isin(sorted(rejected_tables))
    )


def check_load_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count violations of the fact tables' not-null, length and key constraints in the uncleaned staged records.

    Only batches with no violations are written to `<out_dir>/admitted`.
    """
    raw_batches = build_raw_batches(
        read_table(spark, data_dir, RETAIL_RECORDS),
        read_table(spark, data_dir, GENERATION_RECORDS),
    )
    batches = {fact.name: batch for fact, batch in raw_batches.items()}
    return validate_and_write_batches(batches, claim_zone(spark, out_dir, "admitted"))
