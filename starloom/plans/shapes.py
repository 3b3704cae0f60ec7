"""Logical plan checks used to choose a join strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame

_ROW_WISE_NODES = {"Project", "Filter"}
_IN_MEMORY_SOURCES = {"LocalRelation", "Range"}
_FILTERING_JOINS = {"LeftSemi", "LeftAnti"}


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters and projects Parquet files or an in-memory source.

    For such plans, rescanning a column is cheap, and a retried task reads its rows in the same
    order. Neither holds for parsed text, or after a join or a shuffle.
    """
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in _ROW_WISE_NODES:
        node = node.child()
    if node.nodeName() != "LogicalRelation":
        return node.nodeName() in _IN_MEMORY_SOURCES
    relation = node.relation()
    is_file_source = relation.getClass().getSimpleName() == "HadoopFsRelation"
    return is_file_source and relation.fileFormat().toString() == "Parquet"


def may_multiply_rows(df: DataFrame) -> bool:
    """Return whether a join or a generator may make ``df`` larger than its combined inputs."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Generate":
            return True
        if (
            node.nodeName() == "Join"
            and node.joinType().toString() not in _FILTERING_JOINS
        ):
            return True
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return False
