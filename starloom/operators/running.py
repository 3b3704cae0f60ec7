"""Skew-aware running counts per key.

A plain window sorts all rows of a key in one task. Here the rows of a hot key are split into
consecutive slices of bounded size. Each slice is counted in its own window partition, then offset
by the totals of the preceding slices. Other keys form a single slice, so the data is shuffled once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, struct, when, xxhash64
from pyspark.sql.types import IntegralType

from starloom.functions.numbers import flag
from starloom.operators.skew import (
    SkewProfile,
    key_hash,
    array_literal,
    profile_skew,
    range_index,
)

_NULL_TIME_SENTINEL = -(2**63)
_ORDER_COLUMNS = ["_time", "_serial"]
_SLICE_COLUMNS = ["_range", "_tie_range"]


def running_count(
    rows: DataFrame,
    name: str,
    counted: Column,
    *,
    key: Sequence[str],
    time: str,
    row_id: str,
    backwards: bool = False,
    split_ties: bool = False,
) -> DataFrame:
    """Add column ``name`` with the running count, per ``key``, of rows that satisfy ``counted``.

    Rows are ordered by the integer column ``time``, nulls first, or in exactly the reverse order
    if ``backwards`` is set. Rows with equal times share a count, as in a ``RANGE`` frame, unless
    ``split_ties`` orders them by the unique integer column ``row_id``, as in a ``ROWS`` frame.
    Null keys are grouped like any other key.
    """
    if not all(
        isinstance(rows.schema[column].dataType, IntegralType)
        for column in (time, row_id)
    ):
        raise TypeError(
            f"{time} and {row_id} must be whole numbers, such as epoch times"
        )
    timestamp = coalesce(col(time), lit(_NULL_TIME_SENTINEL))
    id_col = col(row_id)
    flagged_df = rows.withColumns(
        {"_time": timestamp, "_serial": id_col, "_counted": flag(counted)}
    )
    profile = profile_skew(flagged_df, key, ranged=_ORDER_COLUMNS)
    # The window and the join below use the same keys, so they share one shuffle and one sort. The
    # struct makes the join null-safe, and the leading hash speeds up the sort.
    slice_keys = {
        "_hash": xxhash64(*key, *_SLICE_COLUMNS),
        "_slice": struct(*key, *_SLICE_COLUMNS),
    }
    sliced_df = flagged_df.withColumns(_build_slice_columns(key, profile))

    direction = desc if backwards else asc
    num_sort_cols = 2 if split_ties else 1
    slice_window = Window.partitionBy(*slice_keys).orderBy(
        *map(direction, _ORDER_COLUMNS[:num_sort_cols])
    )
    counts = sliced_df.withColumns(slice_keys).withColumn(
        name, F.sum("_counted").over(slice_window)
    )
    if not profile.hot_keys:
        return counts.select(*rows.columns, name)

    # Unless ties are split, slices with the same timestamp are peers in this window, so the offset
    # of each one includes the totals of the others.
    key_window = Window.partitionBy(*key).orderBy(
        *map(direction, _SLICE_COLUMNS[:num_sort_cols])
    )
    offsets = (
        sliced_df.filter(key_hash(key).isin(profile.hot_keys))
        .groupBy(*key, *_SLICE_COLUMNS)
        .agg(F.sum("_counted").alias("_total"))
        .withColumn("_carried", F.sum("_total").over(key_window) - col("_total"))
        .withColumns(slice_keys)
        .select(*slice_keys, "_carried")
    )
    total = col(name) + coalesce("_carried", lit(0))
    return counts.join(offsets, list(slice_keys), "left").select(
        *rows.columns, total.alias(name)
    )


def _build_slice_columns(key: Sequence[str], profile: SkewProfile) -> dict[str, Column]:
    """Split hot keys by time range. A hot timestamp gets its own range, split again by row ID."""
    hot_times = _find_hot_timestamps(profile)
    time_boundaries = sorted(
        {*profile.quantiles["_time"], *[time + 1 for time in hot_times]}
    )
    id_boundaries = sorted(set(profile.quantiles["_serial"]))
    is_hot = key_hash(key).isin(profile.hot_keys)

    def assign_range(column: str, boundaries: list[int], condition: Column) -> Column:
        index = range_index(col(column), array_literal(boundaries), len(boundaries))
        return when(condition, index).otherwise(0)

    return {
        "_range": assign_range("_time", time_boundaries, is_hot),
        "_tie_range": assign_range(
            "_serial", id_boundaries, is_hot & col("_time").isin(hot_times)
        ),
    }


def _find_hot_timestamps(profile: SkewProfile) -> list[int]:
    """Return timestamps that span several quantiles, and so have too many rows for one range."""
    quantile_counts = Counter(profile.quantiles["_time"])
    return [
        time
        for time, count in quantile_counts.items()
        if count > 1 and time < 2**63 - 1
    ]
