"""Merge rules for resolving rows with duplicate keys.

Each rule is an aggregation by key, so Spark partially aggregates hot keys before the shuffle,
and the result does not depend on how rows are split into batches. Null is treated as a regular
key value, so drop null keys first if they are not wanted. Ties in the ordering columns are broken
by comparing the remaining columns, so map columns are not supported.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when


@dataclass(frozen=True)
class MergeRule(ABC):
    """Converts rows to state that can be incrementally reduced to one row per ``key``."""

    key: Sequence[str]

    def start(self, df: DataFrame) -> DataFrame:
        """Return the initial state for each input row."""
        return df

    @abstractmethod
    def reduce(self, state: DataFrame) -> DataFrame:
        """Reduce the state to one row per key."""

    def finish(self, state: DataFrame) -> DataFrame:
        """Return the state without its internal columns."""
        return state

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` as a single batch, without persisting state."""
        return self.finish(self.reduce(self.start(df)))


@dataclass(frozen=True)
class Distinct(MergeRule):
    """Deduplicate by key. Use when the key determines all other columns."""

    def reduce(self, state: DataFrame) -> DataFrame:
        return state.dropDuplicates(list(self.key))


@dataclass(frozen=True)
class KeepFirst(MergeRule):
    """Insert or ignore: keep the entire row with the lowest ``order`` values."""

    order: Sequence[str]

    def reduce(self, state: DataFrame) -> DataFrame:
        return _pick_row_per_key(state, self.key, self.order, F.min)


@dataclass(frozen=True)
class KeepLast(MergeRule):
    """Upsert: keep the entire row with the highest ``order`` values, including its nulls."""

    order: Sequence[str]

    def reduce(self, state: DataFrame) -> DataFrame:
        return _pick_row_per_key(state, self.key, self.order, F.max)


@dataclass(frozen=True)
class UpdateColumns(MergeRule):
    """Partial upsert: take ``updated`` from the last row by ``order``, the rest from the first."""

    updated: Sequence[str]
    order: str

    def start(self, df: DataFrame) -> DataFrame:
        order_col = col(self.order)
        return df.withColumns({"_first_seen": order_col, "_last_seen": order_col}).drop(
            self.order
        )

    def reduce(self, state: DataFrame) -> DataFrame:
        excluded_columns = {*self.key, *self.updated, "_first_seen", "_last_seen"}
        insert_only_columns = [
            name for name in state.columns if name not in excluded_columns
        ]
        merged = state.groupBy(*self.key).agg(
            F.min(struct("_first_seen", *insert_only_columns)).alias("_first"),
            F.max(struct("_last_seen", *self.updated)).alias("_last"),
        )
        return merged.select(*self.key, "_first.*", "_last.*").select(*state.columns)

    def finish(self, state: DataFrame) -> DataFrame:
        return state.drop("_first_seen", "_last_seen")


@dataclass(frozen=True)
class Accumulate(MergeRule):
    """Running aggregates. Each function must be able to merge partial results, like ``F.sum``."""

    measures: Mapping[str, Callable[[str], Column]]

    def reduce(self, state: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        ]
        return state.groupBy(*self.key).agg(*agg_exprs).select(*state.columns)


def _pick_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*key, *order)]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*order, *other_columns)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*df.columns)


def update_matching(
    df: DataFrame, keys: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to rows matching ``keys`` and keep the rest, like SQL ``UPDATE``.

    ``keys`` must contain only key columns. Duplicate keys apply once; unmatched keys are ignored.
    """
    flagged_keys = keys.distinct().withColumn("_matched", lit(True))
    updates = {
        name: when(col("_matched"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return (
        df.join(flagged_keys, keys.columns, "left")
        .withColumns(updates)
        .select(*df.columns)
    )
