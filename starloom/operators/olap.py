"""OLAP operations on a fact table that has been joined to its dimensions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, grouping_id, lit

from starloom.functions.numbers import MONEY_TYPE
from starloom.operators.frames import union_all


@dataclass(frozen=True)
class Cube:
    """An OLAP cube that sums ``measure`` over ``facts``, grouped by ``dimensions``.

    Slice, dice, roll-up and drill-down are lazy, and each returns a new cube. Spark reads only
    the columns that the final report uses.
    """

    facts: DataFrame
    dimensions: Sequence[str]
    measure: str
    measure_type: str = MONEY_TYPE

    def slice(self, dimension: str, member: object) -> Cube:
        """Filter one dimension to a single value."""
        return self.dice(**{dimension: [member]})

    def dice(self, **members: Collection[object]) -> Cube:
        """Filter each named dimension to a list of values."""
        facts = self.facts
        for dimension, allowed_values in members.items():
            facts = facts.filter(col(dimension).isin(list(allowed_values)))
        return replace(self, facts=facts)

    def change_level(self, dimension: str, level: str) -> Cube:
        """Roll up or drill down by replacing a dimension with a coarser or finer attribute."""
        if dimension not in self.dimensions:
            raise ValueError(f"{dimension!r} is not one of {list(self.dimensions)}")
        new_dimensions = [
            level if name == dimension else name for name in self.dimensions
        ]
        return replace(self, dimensions=new_dimensions)

    def cells(self) -> DataFrame:
        """Sum the measure for each combination of dimension values present in the facts."""
        return self.facts.groupBy(*self.dimensions).agg(self._total())

    def top(self, k: int, *tiebreakers: Column) -> DataFrame:
        """Return the top ``k`` cells. Break ties by ``tiebreakers``, then dimensions, nulls last."""
        sort_order = [
            desc(self.measure),
            *tiebreakers,
            *map(asc_nulls_last, self.dimensions),
        ]
        return self.cells().orderBy(*sort_order).limit(k)

    def grouping_sets(self, sets: Sequence[Sequence[str]]) -> DataFrame:
        """Compute totals for several subsets of the dimensions in a single scan.

        ``grouping_level`` is a bitmask of the rolled-up dimensions, with the last dimension as the
        least significant bit. It distinguishes a subtotal from a null member. Subtotals are
        computed from the pre-aggregated cells to avoid replicating the facts for each set.
        """
        level = grouping_id().cast("int").alias("grouping_level")
        grouped = self.cells().groupingSets(
            [list(names) for names in sets], *self.dimensions
        )
        return grouped.agg(level, self._total()).select(*self._report_columns())

    def subtotals(self) -> DataFrame:
        """Compute :meth:`grouping_sets` for every subset of the dimensions, like SQL ``CUBE``."""
        return self.grouping_sets(self._subsets())

    def stacked_subtotals(self) -> DataFrame:
        """Compute :meth:`subtotals` as a union of separate aggregations, with one scan each."""

        def aggregate_by(group_cols: Sequence[str]) -> DataFrame:
            bit_positions = enumerate(reversed(self.dimensions))
            level = sum(
                1 << bit for bit, name in bit_positions if name not in group_cols
            )
            facts_with_level = self.facts.withColumn("grouping_level", lit(level))
            return facts_with_level.groupBy("grouping_level", *group_cols).agg(
                self._total()
            )

        return union_all(map(aggregate_by, self._subsets())).select(
            *self._report_columns()
        )

    def _subsets(self) -> list[tuple[str, ...]]:
        sizes = range(len(self.dimensions) + 1)
        return [
            subset for size in sizes for subset in combinations(self.dimensions, size)
        ]

    def _total(self) -> Column:
        return F.sum(self.measure).cast(self.measure_type).alias(self.measure)

    def _report_columns(self) -> list[str]:
        return ["grouping_level", *self.dimensions, self.measure]
