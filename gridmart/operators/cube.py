"""Slice, dice, drill down and roll up over a fact's hierarchies, as one grouping-sets aggregate."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, try_divide

from gridmart.functions.text import ColumnOrName, column


@dataclass(frozen=True, eq=False)
class Measure:
    """A sum over fact rows, or a ratio of two. Sums roll up, so no cell is a mean of means."""

    amount: Column
    weight: Column | None = None


def total(value: ColumnOrName) -> Measure:
    """The sum of the non-null values; null without any."""
    return Measure(column(value))


def mean(value: ColumnOrName) -> Measure:
    """The unweighted mean of the non-null values; null without any."""
    return Measure(column(value), isnotnull(value).cast("int"))


def row_count() -> Measure:
    """The number of fact rows."""
    return Measure(lit(1))


def split_measures(
    measures: Mapping[str, Measure],
) -> tuple[dict[str, Column], list[Column]]:
    """What to add up per fact row, and the aggregates that turn those terms, or sums of them, into the measures."""
    terms, results = {}, []
    for name, measure in measures.items():
        terms[f"_amount_{name}"] = measure.amount
        result = F.sum(f"_amount_{name}")
        if measure.weight is not None:
            terms[f"_weight_{name}"] = measure.weight
            result = try_divide(result, F.sum(f"_weight_{name}"))
        results.append(result.alias(name))
    return terms, results


@dataclass(frozen=True, eq=False)
class DimensionLookup:
    """Levels that live in a dimension table. `defaults` names them, with their value for no match.

    `dimension` opens the table, which happens only for a request that uses one of the levels.
    """

    dimension: Callable[[], DataFrame]
    key: str
    defaults: Mapping[str, str]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the levels to rows that have the key."""
        members = self.dimension().select(self.key, *self.defaults)
        return df.join(members, self.key, "left").fillna(dict(self.defaults))


@dataclass(frozen=True, eq=False)
class Cube:
    """A fact with named hierarchies, each from its coarsest level to its finest, and named measures.

    `grain` names levels that tell fact rows apart, if there are such. `total_members` maps a level
    to a member that already sums the others: it shows as a member but stays out of totals across them.
    `prune` restates a request's filter, as far as it can, on stored columns, so that the scan skips data.
    """

    facts: DataFrame
    hierarchies: Mapping[str, Sequence[str]]
    measures: Mapping[str, Measure]
    lookup: DimensionLookup | None = None
    grain: Sequence[str] = ()
    total_members: Mapping[str, str] = field(default_factory=dict)
    prune: Callable[[Mapping[str, Collection]], Column] | None = None

    @property
    def levels(self) -> list[str]:
        """All levels, hierarchy by hierarchy."""
        return list(chain.from_iterable(self.hierarchies.values()))

    def query(
        self,
        levels: Sequence[str],
        measures: Sequence[str],
        where: Mapping[str, Collection] | None = None,
        totals: Collection[str] = (),
    ) -> DataFrame:
        """One row per cell that holds a fact row.

        `where` keeps the given members of any levels, shown or not. Each hierarchy in `totals` also
        gets subtotals at its coarser levels and a total; a rolled-up level is null in those rows.
        """
        where = where or {}
        unknown = (
            ({*levels, *where} - set(self.levels))
            | (set(measures) - set(self.measures))
            | (set(totals) - set(self.hierarchies))
        )
        if unknown:
            raise ValueError(
                f"the cube has no level, measure or hierarchy named {sorted(unknown)}"
            )

        sums, results = split_measures({name: self.measures[name] for name in measures})
        cells = self._finest_cells(levels, where, sums)
        # A total member is kept apart in every grouping, and dropped where its level is rolled up.
        apart = {
            level: f"_is_total_{level}"
            for level in self.total_members
            if level in levels
        }
        for level, flag in apart.items():
            cells = cells.withColumn(
                flag, col(level).eqNullSafe(self.total_members[level])
            )
        groupings = [
            [*grouping, *apart.values()] for grouping in self._groupings(levels, totals)
        ]
        shown = count("*") > 0
        for level, flag in apart.items():
            shown &= ~col(flag) | (F.grouping(level) == 0)

        def roll_up(rows: DataFrame, sets: list[list[str]]) -> DataFrame:
            grouped = (
                rows.groupingSets(sets, *max(sets, key=len))
                if any(sets)
                else rows.groupBy()
            )
            return grouped.agg(*results, shown.alias("_shown")).where("_shown")

        # Each cell is repeated once per grouping. The key of the lookup has as many members as the data is
        # large, so the groupings without it start from the few sums across it instead.
        many = self.lookup.key if self.lookup and self.lookup.key not in apart else None
        coarse = [grouping for grouping in groupings if many not in grouping]
        if many not in levels or len(coarse) < 2:
            return roll_up(cells, groupings).select(*levels, *measures)
        detailed = roll_up(
            cells, [grouping for grouping in groupings if many in grouping]
        )
        totals_across = (F.sum(name).alias(name) for name in sums)
        across = cells.groupBy(*max(coarse, key=len)).agg(
            count("*").alias("_cells"), *totals_across
        )
        summary = roll_up(across.where(col("_cells") > 0), coarse)
        return detailed.unionByName(summary, allowMissingColumns=True).select(
            *levels, *measures
        )

    def _finest_cells(
        self,
        levels: Sequence[str],
        where: Mapping[str, Collection],
        sums: Mapping[str, Column],
    ) -> DataFrame:
        """Sum the facts to the finest level asked for, before the dimension join and the roll-up."""
        looked_up = (
            set(self.lookup.defaults) & {*levels, *where} if self.lookup else set()
        )
        facts = self.facts.where(self.prune(where)) if self.prune else self.facts
        for level in where.keys() - looked_up:
            facts = facts.where(col(level).isin(list(where[level])))
        for level, member in self.total_members.items():
            if level not in levels and set(where.get(level, ())) != {member}:
                facts = facts.where(~col(level).eqNullSafe(member))

        keys = [level for level in levels if level not in looked_up]
        if looked_up and self.lookup.key not in keys:
            keys.append(self.lookup.key)
        if self.grain and set(self.grain) <= set(keys):
            cells = facts.select(
                *keys, *(value.alias(name) for name, value in sums.items())
            )
        else:
            cells = (
                facts.groupBy(*keys)
                .agg(
                    count("*").alias("_rows"),
                    *(F.sum(value).alias(name) for name, value in sums.items()),
                )
                .where(col("_rows") > 0)
            )

        if looked_up:
            cells = self.lookup.attach(cells)
        for level in where.keys() & looked_up:
            cells = cells.where(col(level).isin(list(where[level])))
        return cells

    def _groupings(
        self, levels: Sequence[str], totals: Collection[str]
    ) -> list[list[str]]:
        depths = []
        for name, hierarchy in self.hierarchies.items():
            shown = [level for level in hierarchy if level in levels]
            depths.append(
                [shown[:depth] for depth in range(len(shown) + 1)]
                if name in totals
                else [shown]
            )
        return [list(chain.from_iterable(choice)) for choice in product(*depths)]
