"""Dry run of the warehouse load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from gridmart.functions.periods import Calendar
from gridmart.model import CALENDAR
from gridmart.operators.constraints import TableSpec
from gridmart.operators.merge import differences
from gridmart.operators.reshape import union_by_name
from gridmart.plans.transform.zones import Staged, build_star_schema
from gridmart.runtime import holding, joining_in_place, materialize, run_concurrently
from gridmart.schema import FACT_MACRO, FACTS
from gridmart.sources.tables import read_table


def preview_load_changes(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """List the fact rows that loading the staged records would insert, update or delete, without modifying any table.

    A load overwrites whole months, so a batch covering few economies yields many `removed` rows for the others.
    The comparison runs eagerly, and the result is read from its checkpoint.
    """

    def diff_fact(fact: TableSpec, batch: DataFrame) -> DataFrame:
        periods = [period for (period,) in batch.select("period").distinct().collect()]
        stored = read_table(spark, data_dir, fact).where(col("period").isin(periods))
        member = concat_ws(
            "", *(name for name in fact.key if name not in FACT_MACRO.key)
        ).alias("member")
        diff = materialize(differences(stored, batch, fact.key))
        return diff.select(
            lit(fact.name).alias("table_name"),
            *FACT_MACRO.key,
            member,
            "change",
            "changed_columns"
        )

    with holding() as persist:
        tables = build_star_schema(
            Staged.from_records(spark, data_dir, calendar), calendar, persist
        )
        batches = run_concurrently(
            spark, {fact: partial(persist, tables[fact]) for fact in FACTS}
        )
        # Shuffle stored rows to match the batch's partitioning. The batch has one row per key, so no economy causes skew.
        with joining_in_place(spark):
            diffs = run_concurrently(
                spark, {fact: partial(diff_fact, fact, batches[fact]) for fact in FACTS}
            )
    return union_by_name(diffs.values())
