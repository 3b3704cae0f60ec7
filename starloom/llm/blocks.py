"""Shared similarity join utilities: size-bounded blocks of sorted rows and local spanning forests.

Each group is compared one block pair at a time, so large groups are spread over many tasks. Each
task returns a spanning forest of its matches, which preserves connectivity with far fewer edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from starloom.llm.batches import positions_within_runs
from starloom.plans.sizes import get_shuffle_partitions

# A block ID is the partition ID followed by a per-partition sequence number of this many bits.
SERIAL_BITS = 32


def range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into evenly sized range partitions. A unique last column splits skewed keys."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], group_col: str, block_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split a task's sorted batches into single-group blocks of at most ``block_rows`` rows.

    Yields each batch with its block IDs and block lengths. IDs increase in sort order.
    """
    next_id = TaskContext.get().partitionId() << SERIAL_BITS
    for batch in filter(len, batches):
        is_boundary = pc.not_equal(
            batch[group_col][1:], batch[group_col][:-1]
        ).to_numpy(zero_copy_only=False)
        run_lengths = np.diff(
            np.flatnonzero(is_boundary) + 1, prepend=0, append=len(batch)
        )
        starts = np.flatnonzero(positions_within_runs(run_lengths) % block_rows == 0)
        yield batch, next_id + np.arange(len(starts)), np.diff(
            starts, append=len(batch)
        )
        next_id += len(starts)


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of edges ``(left[i], right[i])`` and the smallest node connected to each."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return nodes, nodes[roots]


class SpanningForest:
    """Accumulates edges, periodically compacting them to node-to-root edges to limit memory."""

    def __init__(self, max_pending_edges: int = 1 << 19) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._spare_links = max_pending_edges
        self._added = 0

    def __len__(self) -> int:
        return self._links[0].shape[1] + self._added

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self._links.append(np.stack([left, right]))
        self._added += len(left)
        if self._added > self._spare_links:
            self._links, self._added = [np.stack(self.stars())], 0

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply :func:`find_component_roots` to all edges added so far."""
        return find_component_roots(*np.concatenate(self._links, axis=1))
