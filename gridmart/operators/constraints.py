"""Table specifications and validation of the database-style constraints that Parquet does not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count_if,
    greatest,
    isnull,
    length,
    lit,
    zeroifnull,
)

from gridmart.functions.text import matches
from gridmart.operators.reshape import rows_of, union_by_name
from gridmart.runtime import run_concurrently


class ConstraintViolation(ValueError):
    """Raised when a batch violates the constraints of its target table."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    `key` is the natural key and `surrogate` the surrogate key; both are unique and non-nullable.
    `required` lists additional non-nullable columns, `lengths` sets maximum character lengths, and
    `patterns` sets the formats that values must match. If `by_period` is set, the table is
    partitioned and overwritten by month.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)
    by_period: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def not_null(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [
            name
            for name in self.columns
            if name in (*self.key, self.surrogate, *self.required)
        ]

    def extended(self, columns: Mapping[str, str]) -> "TableSpec":
        """Return a copy of this spec with `columns` appended."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one (`table_name`, `rule`, `violations`) row per rule in `spec`, including rules that pass.

    Row-level rules are evaluated in the same pass as the duplicate key check.
    """
    row_rules = {f"{name}_null": isnull(name) for name in spec.not_null}
    row_rules |= {
        f"{name}_length": length(name) > max_length
        for name, max_length in spec.lengths.items()
    }
    row_rules |= {
        f"{name}_format": ~matches(name, pattern)
        for name, pattern in spec.patterns.items()
    }
    reports = [_count_violations(df, spec.key, "duplicate_key", row_rules)]
    if spec.surrogate:
        reports.append(
            _count_violations(df, (spec.surrogate,), f"duplicate_{spec.surrogate}", {})
        )
    return union_by_name(reports).select(
        lit(spec.name).alias("table_name"), "rule", "violations"
    )


def _count_violations(
    df: DataFrame, key: tuple[str, ...], key_rule: str, row_rules: Mapping[str, Column]
) -> DataFrame:
    # count(a, b) only counts rows where all of its arguments are non-null.
    duplicate_count = (
        greatest(call_function("count", *key) - 1, lit(0)) if key else lit(0)
    )
    per_key_df = df.groupBy(*key).agg(
        *(count_if(is_invalid).alias(rule) for rule, is_invalid in row_rules.items()),
        duplicate_count.alias(key_rule),
    )
    rules = [*row_rules, key_rule]
    totals_df = per_key_df.agg(*(F.sum(rule).alias(rule) for rule in rules))
    return totals_df.select(
        rows_of({"rule": lit(rule), "violations": zeroifnull(rule)} for rule in rules)
    )


def require_valid(spark: SparkSession, batches: Mapping[TableSpec, DataFrame]) -> None:
    """Validate the batches concurrently. If any rules fail, raise `ConstraintViolation` listing all of them."""

    def collect_violations(spec: TableSpec) -> list[str]:
        counts = count_violations(batches[spec], spec).collect()
        return [
            f"{table}: {rule} in {row_count} rows"
            for table, rule, row_count in counts
            if row_count
        ]

    results = run_concurrently(
        spark, {spec: partial(collect_violations, spec) for spec in batches}
    )
    if violations := [message for messages in results.values() for message in messages]:
        raise ConstraintViolation("; ".join(violations))
