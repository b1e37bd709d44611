"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet every group's token target, those that minimize token-level
relative entropy to the original corpus are an exponential tilt: a document's rate is
exp(sum of its groups' multipliers), capped at the repetition limit. The multipliers minimize a
convex dual whose gradient is each group's expected token count minus its target. They are solved
with Newton's method, and the rates are then rounded to integer copy counts.

All per-group state stays in DataFrames, so this scales to one source per web host.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    exp,
    first,
    floor,
    isnotnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridmart.llm.corpus import ROW_KEY, row_key
from gridmart.llm.scratch import scratch_tables, settle
from gridmart.operators.joins import attach_summary, join_groups
from gridmart.operators.ordering import RangePartitionedTable, number_rows

log = logging.getLogger(__name__)

_WORD = r"[^\x20\x09-\x0D]+"


def measure_documents(
    docs: DataFrame, group_columns: Sequence[str] = ("source",)
) -> DataFrame:
    """Return `doc_id`, `digest`, the grouping columns and `size` for each document.

    `size` is the number of words separated by ASCII whitespace, or 0 for null text.
    """
    word_count = zeroifnull(regexp_count("text", lit(_WORD))).cast("bigint")
    return settle(docs.select(*row_key(), *group_columns, word_count.alias("size")))


def assign_cyclic_weights(
    doc_sizes: DataFrame,
    group_column: str = "source",
    cycle: Sequence[float] = (1, 2, 3),
) -> DataFrame:
    """Assign each group a `weight` round-robin from `cycle`, in code point order with nulls last."""
    groups = number_rows(
        doc_sizes.select(group_column).distinct(),
        [asc_nulls_last(group_column)],
        "_turn",
        start=0,
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return groups.select(
        group_column, weights[(col("_turn") % len(cycle)).cast("int")].alias("weight")
    )


def allocate_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    group_column: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Allocate `share` of all tokens by `weight`, returning each group's `group_rows`, `group_size` and `target`.

    Each target is capped at `max_copies` times the group size, and the excess is redistributed by
    weight until no group exceeds its cap. A group without a weight gets a target of 0.
    """
    group_sizes = doc_sizes.groupBy(group_column).agg(
        count("*").alias("group_rows"), F.sum("size").alias("group_size")
    )
    groups = settle(
        join_groups(group_sizes, weights, [group_column], "left").withColumn(
            "weight", zeroifnull("weight")
        )
    )
    cap = (col("group_size") * max_copies).cast("double")
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > cap
        total_tokens, capped_tokens, uncapped_weight = groups.agg(
            F.sum("group_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return groups.select(
                *group_sizes.columns, least(col("weight") * scale, cap).alias("target")
            )
        scale = next_scale


def balance_rates(
    doc_sizes: DataFrame,
    targets: Mapping[str, DataFrame],
    max_copies: int = 3,
    tolerance: float = 1e-7,
    max_sweeps: int = 60,
) -> DataFrame:
    """Compute the sampling `rate` of each cell, a combination of values of the grouping columns in `targets`.

    Each DataFrame in `targets` has its grouping column and a `target`. Null is a regular group, and
    groups without a target are unconstrained. Documents in a cell share a rate, so the solver iterates
    on per-cell totals. The groups of one column are disjoint, so its Hessian block is diagonal and one
    aggregation gives the exact Newton step for all its multipliers. Each sweep updates the columns in
    turn. If the targets are jointly infeasible, the solver stops after `max_sweeps` and logs a warning.
    """
    rate = least(exp("tilt"), lit(float(max_copies)))
    expected = F.sum(rate * col("cell_size"))
    target = F.max("target")
    # Gradient / curvature. Including capped cells in the curvature and using a trust region can only shrink the step.
    newton_step = least((target - expected) / expected, lit(1.0))
    is_capped = F.min(when(col("cell_size") > 0, rate)) >= max_copies
    skip_update = target.isNull() | (expected == 0) | (is_capped & (target > expected))
    step = (
        when(expected.isNull(), None)
        .when(skip_update, 0.0)
        .when(target <= 0, float("-inf"))
        .otherwise(newton_step)
    )

    with scratch_tables(doc_sizes.sparkSession) as materialize:
        cell_totals = doc_sizes.groupBy(*targets).agg(
            F.sum("size").alias("cell_size"), count("*").alias("cell_rows")
        )
        cells = materialize(cell_totals.withColumn("tilt", lit(0.0)))
        cell_count = cells.count()
        for _ in range(max_sweeps):
            max_step = 0.0
            for column, group_targets in targets.items():
                groups = cells.unionByName(
                    group_targets.select(column, "target"), allowMissingColumns=True
                ).groupBy(column)
                steps = groups.agg(step.alias("step"), count("*").alias("cells")).where(
                    isnotnull("step")
                )
                updated = attach_summary(
                    cells, steps, [column], "cells", at_most=cell_count
                )
                updated = materialize(
                    updated.withColumn("tilt", col("tilt") + col("step"))
                )
                max_step = max(
                    max_step, updated.agg(F.max(F.abs("step"))).first()[0] or 0.0
                )
                cells = updated.select(*cells.columns)
            # With one column convergence is quadratic, so the remaining error is the square of the last step.
            if max_step ** (2 if len(targets) == 1 else 1) <= tolerance:
                break
        else:
            log.warning(
                "the targets are not met after %d sweeps; the last step was %.3g",
                max_sweeps,
                max_step,
            )
        return settle(
            cells.select(*targets, "cell_size", "cell_rows", rate.alias("rate"))
        )


def round_to_copies(
    doc_sizes: DataFrame, rates: DataFrame, group_columns: Sequence[str], seed: int = 0
) -> DataFrame:
    """Add each document's `rate` and `copies`, which is the rate rounded down or up.

    Within a cell, documents are rounded up in seeded random order while they fit the target. The
    remaining document that best closes the gap is also rounded up if that reduces the error, so a cell
    misses its target by at most half a document. Documents without words get no copies.
    """
    join_cell_summary = partial(
        attach_summary, keys=group_columns, at_most=rates.count()
    )
    with_rates = join_cell_summary(doc_sizes, rates, size="cell_rows").withColumn(
        "draw", xxhash64(lit(seed), *ROW_KEY)
    )
    base_copies, size = floor("rate"), col("size")
    budget = (col("rate") - base_copies) * col("cell_size")
    ordered = RangePartitionedTable(with_rates, group_columns, "draw").running_totals(
        ["size"]
    )
    ordered = settle(
        ordered.withColumns(
            {"spare": budget, "fits": col("size_before") + size <= budget}
        )
    )

    gap = first("spare") - F.sum(when(col("fits"), size).otherwise(0))
    gaps = ordered.groupBy(*group_columns).agg(
        gap.alias("gap"), count("*").alias("rows")
    )
    error = F.abs(size - col("gap"))
    best_offset = F.min(
        when(~col("fits") & (error < col("gap")), struct(error, "size_before"))
    )["size_before"]
    with_gaps = join_cell_summary(ordered, gaps, size="rows")
    best_offsets = with_gaps.groupBy(*group_columns).agg(
        best_offset.alias("closer"), count("*").alias("rows")
    )

    is_rounded_up = col("fits") | col("size_before").eqNullSafe(col("closer"))
    copies = when(size > 0, base_copies + is_rounded_up.cast("bigint")).otherwise(0)
    return join_cell_summary(ordered, best_offsets, size="rows").select(
        *doc_sizes.columns, "rate", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count from a `weight` per `source` (default: `assign_cyclic_weights`).

    Returns one row per input row, including duplicates: `doc_id`, `size`, the source's `source_size` and
    `target`, `taken` (words across all copies), `copies`, `rate`, `source` and `digest`. A null source
    is its own group, and null text has size 0. Other columns are ignored. The result is deterministic,
    and empty input produces an empty result.
    """
    doc_sizes = measure_documents(docs)
    weights = (
        assign_cyclic_weights(doc_sizes)
        if weights is None
        else weights.select("source", "weight")
    )
    targets = allocate_targets(doc_sizes, weights, "source", share, max_copies)
    with_copies = round_to_copies(
        doc_sizes,
        balance_rates(doc_sizes, {"source": targets}, max_copies),
        ["source"],
        seed,
    )
    return attach_summary(with_copies, targets, ["source"], "group_rows").select(
        "doc_id",
        "size",
        col("group_size").alias("source_size"),
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "rate",
        "source",
        "digest",
    )
