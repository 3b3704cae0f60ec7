"""Distributed phase of the grid order join: prune or resolve interval pairs using their bounds.

Each interval of the sorted unit vectors has a bounding box on the principal axes and a bounding
ball in the full space. A pair of intervals is pruned if their boxes or balls are too far apart for
any link. It is *resolved* if their balls are so close that all vector pairs are linked. Those links
are counted from the interval sizes, so a large group of near-duplicates is never compared pairwise.
All remaining pairs are split 32 ways on each side, down to single blocks.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from starloom.llm.blocks import SERIAL_BITS
from starloom.operators.frames import union_all
from starloom.storage.work import stage

# Allows for rounding error in the bounds, so that no pair is wrongly pruned or resolved.
TOLERANCE = 1e-6

_FAN_OUT_BITS = 5
_BLOCK_SUMMARY_COLUMNS = ["block", "node", "rows", "low", "high", "centre", "radius"]


class IntervalJoinResult(NamedTuple):
    """Result of the interval join.

    ``open_pairs`` holds the unresolved block pairs, with ``one <= other``. ``settled_links`` holds
    ``(node, links, root)`` for the resolved pairs.
    """

    open_pairs: DataFrame
    settled_links: DataFrame


def join_intervals(
    blocks: DataFrame, dimensions: int, epsilon: float
) -> IntervalJoinResult:
    """Self-join the blocks of each ``group``, linking vectors within distance ``epsilon``.

    ``blocks`` has the ``block`` ids from :func:`~starloom.llm.blocks.split_into_blocks`, the box
    corners ``low`` and ``high``, a ``centre`` and a ``radius``, and ``nodes`` with their duplicate
    counts in ``copies``. ``node`` is a representative node, and ``rows`` is the sum of ``copies``.
    """
    task_id = shiftright("block", SERIAL_BITS)
    serial = col("block") % (1 << SERIAL_BITS)
    max_task_id, max_serial = (
        n or 0 for n in blocks.agg(F.max(task_id), F.max(serial)).first()
    )
    numbered = blocks.withColumn("number", task_id * (max_serial + 1) + serial)
    number_bits = ((max_task_id + 1) * (max_serial + 1)).bit_length()
    levels = [numbered.select("group", "number", *_BLOCK_SUMMARY_COLUMNS)]
    while len(levels) * _FAN_OUT_BITS < number_bits:
        levels.append(_merged(levels[-1], dimensions))

    pairs = blocks.select(
        "group", lit(0).alias("one"), lit(0).alias("other")
    ).distinct()
    resolved = []
    for level, intervals in reversed(list(enumerate(levels))):
        candidates = stage(
            _find_candidate_subintervals(pairs, intervals, dimensions, epsilon), "pairs"
        )
        resolved.append(candidates.filter("all_linked").withColumn("level", lit(level)))
        unresolved = candidates.filter("NOT all_linked")
        pairs = unresolved.select("group", "a_number", "b_number").toDF(
            "group", "one", "other"
        )
    open_pairs = unresolved.select("a_block", "b_block").toDF("one", "other")
    return IntervalJoinResult(
        open_pairs, _build_resolved_links(numbered, union_all(resolved), len(levels))
    )


def _find_candidate_subintervals(
    pairs: DataFrame, subintervals: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Expand each interval pair into the subinterval pairs ``a <= b`` that may contain a link."""
    a = subintervals.withColumn("one", _parent()).alias("a")
    b = subintervals.withColumn("other", _parent()).alias("b")
    centre_distance = _distance("a.centre", "b.centre")
    radius_sum = col("a.radius") + col("b.radius")
    side_columns = product("ab", ["number", "block", "node", "rows"])
    return (
        pairs.join(a, ["group", "one"])
        .join(b, ["group", "other"])
        .filter(col("a.number") <= col("b.number"))
        .filter(
            sum(F.pow(_gap(d), 2) for d in range(dimensions))
            <= (epsilon + TOLERANCE) ** 2
        )
        .filter(centre_distance - radius_sum <= epsilon + TOLERANCE)
        .select(
            "group",
            *[
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for side, name in side_columns
            ],
            (centre_distance + radius_sum <= epsilon - TOLERANCE).alias("all_linked"),
        )
    )


def _merged(intervals: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate interval bounds to the parent level. Each parent uses its first child's centre."""
    parents = intervals.groupBy("group", _parent().alias("number")).agg(
        F.min("block").alias("block"),
        F.min("node").alias("node"),
        F.sum("rows").alias("rows"),
        array(*[F.min(col("low")[d]) for d in range(dimensions)]).alias("low"),
        array(*[F.max(col("high")[d]) for d in range(dimensions)]).alias("high"),
        min_by("centre", "block").alias("centre"),
        collect_list(struct("centre", "radius")).alias("parts"),
    )
    covering_radii = transform(
        "parts", lambda p: _distance(p["centre"], "centre") + p["radius"]
    )
    return parents.withColumn("radius", array_max(covering_radii)).drop("parts")


def _build_resolved_links(
    blocks: DataFrame, resolved_pairs: DataFrame, num_levels: int
) -> DataFrame:
    """Return each node's resolved link count, plus zero-count edges connecting resolved pairs."""

    def directed_edge(src: str, dst: str) -> Column:
        return struct(
            col(f"{src}_number").alias("number"),
            col(f"{src}_node").alias("node"),
            col(f"{dst}_rows").alias("links"),
            col(f"{dst}_node").alias("root"),
        )

    both_directions = array_distinct(
        array(directed_edge("a", "b"), directed_edge("b", "a"))
    )
    edges = resolved_pairs.select("group", "level", inline(both_directions))
    per_interval = edges.groupBy("group", "level", "number").agg(
        F.sum("links").alias("links"),
        bool_or(col("node") == col("root")).alias("meets_itself"),
        F.min("node").alias("root"),
    )
    ancestors = array(
        *[shiftright("number", _FAN_OUT_BITS * n) for n in range(num_levels)]
    )
    per_block = (
        blocks.select("group", "block", posexplode(ancestors).alias("level", "number"))
        .join(per_interval, ["group", "level", "number"])
        .groupBy("block")
        .agg(
            F.sum("links").alias("links"),
            bool_or("meets_itself").alias("meets_itself"),
            max_by("root", "level").alias("root"),
        )
    )
    members = per_block.join(blocks.select("block", "nodes", "copies"), "block").select(
        "links", "meets_itself", "root", inline(arrays_zip("nodes", "copies"))
    )
    link_count = col("links") - when(col("meets_itself"), col("copies")).otherwise(0)
    root_edges = edges.select("node", lit(0), "root")
    return (
        members.select("nodes", link_count, "root")
        .union(root_edges)
        .toDF("node", "links", "root")
    )


def _parent() -> Column:
    return shiftright("number", _FAN_OUT_BITS)


def _gap(dimension: int) -> Column:
    a_low, a_high, b_low, b_high = (
        col(corner)[dimension] for corner in ("a.low", "a.high", "b.low", "b.high")
    )
    return greatest(a_low - b_high, b_low - a_high, lit(0.0))


def _distance(left: Column | str, right: Column | str) -> Column:
    differences = zip_with(left, right, lambda x, y: x - y)
    return sqrt(aggregate(differences, lit(0.0), lambda acc, x: acc + x * x))
