"""Hot key detection and range boundaries, used by other operators to balance their partitions.

These estimates only affect partitioning. A poor estimate can slow a job down, but it never
changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    get,
    lit,
    percentile_approx,
    split,
    when,
    xxhash64,
)

from starloom.plans.sizes import estimate_size_bytes, get_shuffle_partitions

Key = tuple[str, ...]

_PROFILED_BYTES = 64 << 20
_MAX_HOT_KEYS = 1_000
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class SkewProfile:
    """The :func:`key_hash` of each hot key, and the ascending quantiles of each range column."""

    hot_keys: list[int]
    quantiles: dict[str, list[int]]


def key_hash(key: Sequence[str | Column]) -> Column:
    """Hash the key columns. A collision with a hot key is harmless: both keys get split."""
    return xxhash64(*key)


def profile_skew(
    rows: DataFrame, key: Sequence[str], ranged: Sequence[str] = ()
) -> SkewProfile:
    """Profile ``rows`` for skew in one pass over the needed columns, using fixed-size sketches.

    A key is hot if it would fill more than half of an average shuffle partition. The quantiles
    split each integer column in ``ranged`` into a few ranges per shuffle partition.
    """
    (hot_keys,), quantiles = _compute_hot_keys_and_quantiles(rows, [key], ranged)
    return SkewProfile(
        hot_keys, {name: values or [] for name, values in zip(ranged, quantiles)}
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[Key]) -> dict[Key, list[int]]:
    """Return the :func:`key_hash` of the hot values of each key, computed in a single pass."""
    distinct_keys = list(dict.fromkeys(keys))
    return dict(
        zip(distinct_keys, _compute_hot_keys_and_quantiles(rows, distinct_keys, ())[0])
    )


def _compute_hot_keys_and_quantiles(
    rows: DataFrame, keys: Sequence[Sequence[str]], ranged: Sequence[str]
) -> tuple[list[list[int]], list[list[int] | None]]:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    max_hot_keys = min(2 * num_partitions, _MAX_HOT_KEYS)
    num_ranges = _RANGES_PER_TASK * num_partitions
    probabilities = array_literal(
        [i / num_ranges for i in range(1, num_ranges)], "double"
    )

    hash_cols = {f"_key_{i}": key_hash(key) for i, key in enumerate(keys)}
    sample_df = rows.withColumns(hash_cols).select(*hash_cols, *ranged)
    size_bytes = estimate_size_bytes(sample_df) or 0
    if size_bytes > _PROFILED_BYTES:
        sample_df = sample_df.sample(_PROFILED_BYTES / size_bytes, seed=0)
    sketch_limits = lit(max_hot_keys), lit(20 * max_hot_keys)
    total, *sketches = sample_df.agg(
        count("*"),
        *[
            call_function("approx_top_k", col(name), *sketch_limits)
            for name in hash_cols
        ],
        *[percentile_approx(name, probabilities, 10 * num_ranges) for name in ranged],
    ).first()
    top_keys = sketches[: len(keys)]
    quantiles = sketches[len(keys) :]
    return [
        [item for item, n in top if n * max_hot_keys > total] for top in top_keys
    ], quantiles


def array_literal(values: Sequence[float], element_type: str = "bigint") -> Column:
    """Build an array literal. It is sent to the JVM as one string, which is fast at any length."""
    items = split(lit(",".join(map(repr, values))), ",") if values else array()
    return items.cast(f"array<{element_type}>")


def range_index(value: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the ascending ``boundaries`` that are at or below ``value``, using binary search."""
    strides = [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(array_literal(strides, "int"), lit(0), advance)
