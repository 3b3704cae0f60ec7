"""Fact-to-dimension joins that handle large dimensions and hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from starloom.operators.skew import find_hot_keys, key_hash
from starloom.plans.shapes import is_plain_scan, may_multiply_rows
from starloom.plans.sizes import fits_broadcast, get_shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4


class Dimension(NamedTuple):
    """A dimension table with its join keys and join type. Key names must match on both sides."""

    table: DataFrame
    on: Sequence[str]
    how: JoinType = "inner"


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join ``df`` to a single lookup table using :func:`join_star`."""
    return join_star(df, Dimension(table, on, how))


def join_star(fact: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Join a fact table to each dimension in order. All join keys must be fact columns.

    A dimension within the session's broadcast threshold is broadcast, unless it is itself a join,
    whose size is only known to adaptive query execution. For larger dimensions, the fact table's
    hot keys are detected in one pass and salted: their rows are spread across all shuffle
    partitions, and only the matching dimension rows are replicated. To avoid recomputation, this
    applies only when the fact is a plain scan; stage a derived fact first to enable salting.

    Mismatched key types are first cast to the wider type, so results never depend on the strategy.
    """
    fact, dimensions = _with_common_key_types(fact, dimensions)
    broadcastable = [fits_broadcast(dimension.table) for dimension in dimensions]
    shuffle_keys = [
        tuple(d.on)
        for d, can_broadcast in zip(dimensions, broadcastable)
        if not can_broadcast
    ]
    hot_keys_by_join = (
        find_hot_keys(fact, shuffle_keys)
        if shuffle_keys and is_plain_scan(fact)
        else {}
    )
    joined = _with_deterministic_salt(fact) if any(hot_keys_by_join.values()) else fact
    for (table, on, how), can_broadcast in zip(dimensions, broadcastable):
        if can_broadcast:
            table = table if may_multiply_rows(table) else broadcast(table)
        if not can_broadcast and (hot_keys := hot_keys_by_join.get(tuple(on))):
            joined = _salted_join(joined, Dimension(table, on, how), hot_keys)
        else:
            joined = joined.join(table, list(on), how)
    return joined.drop("_lot")


def join_bucketed(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join two tables co-bucketed by ``on``, shuffling only rows with hot keys.

    Each bucket is joined by a single task and cannot be split, so rows with hot keys are read
    separately, using regular file splits, and salted.
    """
    if fits_broadcast(table) or not (
        hot_keys := find_hot_keys(df, [tuple(on)])[tuple(on)]
    ):
        return df.join(table, list(on), how)
    is_hot = key_hash(on).isin(hot_keys)
    hot_dimension = Dimension(table.filter(is_hot), on, how)
    salted = _salted_join(
        _with_deterministic_salt(df.filter(is_hot)), hot_dimension, hot_keys
    ).drop("_lot")
    return df.filter(~is_hot).join(table, list(on), how).unionByName(salted)


def _with_common_key_types(
    fact: DataFrame, dimensions: Sequence[Dimension]
) -> tuple[DataFrame, list[Dimension]]:
    for table, on, _ in dimensions:
        if mismatched := _find_type_mismatches(fact, table, on):
            fact = _cast_to_match(
                fact,
                fact.select(*mismatched).union(table.select(*mismatched)),
                mismatched,
            )
    return fact, [
        Dimension(_cast_to_match(table, fact, on), on, how)
        for table, on, how in dimensions
    ]


def _find_type_mismatches(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[str]:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    return [name for name in columns if left_types[name] != right_types[name]]


def _cast_to_match(
    df: DataFrame, reference: DataFrame, columns: Sequence[str]
) -> DataFrame:
    mismatched = _find_type_mismatches(df, reference, columns)
    casts = {
        name: col(name).cast(reference.schema[name].dataType) for name in mismatched
    }
    return df.withColumns(casts) if casts else df


def _num_salts(df: DataFrame) -> int:
    return _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)


def _with_deterministic_salt(df: DataFrame) -> DataFrame:
    """Add a salt that distributes even identical rows and is stable across task retries.

    A random salt would drop or duplicate rows when a task is recomputed after executor loss.
    """
    salt_source = (
        monotonically_increasing_id() if is_plain_scan(df) else spark_partition_id()
    )
    return df.withColumn("_lot", pmod(F.hash(salt_source), _num_salts(df)))


def _salted_join(df: DataFrame, dimension: Dimension, hot_keys: list[int]) -> DataFrame:
    table, on, how = dimension
    is_hot = key_hash(on).isin(hot_keys)
    salted = df.withColumn("_salt", when(is_hot, col("_lot")).otherwise(0))
    max_salt = when(is_hot, _num_salts(df) - 1).otherwise(0)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
