"""Find near-duplicate embeddings with an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2 t)`` apart,
and projection never increases that distance. Vectors are sorted by their cell in an epsilon-width
grid over the top principal components, so each interval of the sort order has a small bounding box.
The self-join recursively splits intervals and prunes any pair whose bounding boxes are more than
``epsilon`` apart.

Spark splits intervals down to size-bounded blocks, and tasks continue within each block pair. Tight
clusters of near duplicates are linked without pairwise comparison; see :mod:`starloom.llm.intervals`.
Pruning depends on the data: if variance is spread evenly over many dimensions, few pairs are pruned
and the cost approaches quadratic in the rows per label, though it stays balanced across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.llm.batches import list_array, positions_within_runs
from starloom.llm.blocks import (
    split_into_blocks,
    range_partition_and_sort,
    find_component_roots,
)
from starloom.llm.intervals import TOLERANCE, join_intervals
from starloom.llm.vectors import as_matrix, is_valid_vector, squared_norms
from starloom.operators.components import component_roots
from starloom.operators.joins import lookup
from starloom.plans.sizes import get_shuffle_partitions
from starloom.storage.work import stage, stage_result

# These two columns hold the 128-bit hash used to merge exact duplicates and join results back.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_LEAF_ROWS = 256
# Each block is stored as a single row, so blocks hold fewer vectors when the vectors are long.
_BLOCK_VALUES = 1 << 18
# Longer vectors are truncated before projection to bound the size of the covariance matrix.
_MAX_PROJECTION_WIDTH = 1_024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    grid_dimensions: int = 12,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    Rows are linked if they share a non-null ``within`` value and their ``embedding`` vectors have
    equal length and a double-precision cosine similarity of at least ``min_cosine``. ``n_links``
    counts the other directly linked rows, including exact duplicates. ``component_id`` is the
    smallest ``vec_id`` in the connected component, and ``kept`` flags the rows with that ID. Null
    vectors, zero vectors and vectors with null or non-finite elements have no links. Other columns
    are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    label = col(within).cast("string") if within else lit("")
    group_key = when(
        is_valid_vector("embedding"), concat(size("embedding"), lit(":"), label)
    )
    keyed_df = embeddings.select("vec_id", group_key.alias("group"), "embedding")
    digest_exprs = {
        name: xxhash64(lit(name), "group", "embedding") for name in _DIGEST_COLUMNS
    }
    valid_df = keyed_df.filter(col("group").isNotNull()).withColumns(digest_exprs)
    deduplicated_df = valid_df.groupBy(*_DIGEST_COLUMNS).agg(
        any_value("group").alias("group"),
        any_value("embedding").alias("embedding"),
        F.min("vec_id").alias("lowest_id"),
        count("*").alias("copies"),
    )

    def build_summaries() -> DataFrame:
        # Assign IDs after the last shuffle and materialize them so task retries cannot collide.
        nodes_df = stage(
            deduplicated_df.withColumn("node", monotonically_increasing_id()), "vectors"
        )
        return _summarize_nodes(
            nodes_df,
            _similarity_join(nodes_df, min_cosine, grid_dimensions, block_rows),
        )

    summaries_df = stage_result(build_summaries, "components")
    clustered_df = lookup(
        valid_df.select("vec_id", *_DIGEST_COLUMNS), summaries_df, _DIGEST_COLUMNS
    ).drop(*_DIGEST_COLUMNS)
    invalid_df = keyed_df.filter(col("group").isNull()).select(
        "vec_id",
        lit(0).cast("bigint").alias("n_links"),
        col("vec_id").alias("component_id"),
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return clustered_df.unionByName(invalid_df).select(
        "vec_id", "n_links", "component_id", is_representative
    )


def _summarize_nodes(nodes_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return the digest, ``n_links`` and ``component_id`` of each distinct vector."""
    roots_df = component_roots(matches_df.select("node", "root"))
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = stage(
        nodes_df.join(roots_df, "node", "left")
        .join(link_counts_df, "node", "left")
        .select(
            *_DIGEST_COLUMNS,
            "lowest_id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        ),
        "components",
    )
    component_ids_df = components_df.groupBy("root").agg(
        F.min("lowest_id").alias("component_id")
    )
    return lookup(components_df, component_ids_df, ["root"]).select(
        *_DIGEST_COLUMNS, "n_links", "component_id"
    )


def _similarity_join(
    nodes_df: DataFrame, min_cosine: float, dimensions: int, block_rows: int
) -> DataFrame:
    """Self-join vectors on cosine similarity and return ``(node, links, root)`` rows.

    ``links`` is a partial count, with each of a node's links counted once across its rows.
    ``root`` is a node in the same connected component.
    """
    max_distance = math.sqrt(2 - 2 * min_cosine)
    epsilon = max_distance + TOLERANCE
    max_width = (
        nodes_df.agg(F.max(substring_index("group", ":", 1).cast("int"))).first()[0]
        or 1
    )
    axes = _compute_principal_axes(
        nodes_df, min(max_width, _MAX_PROJECTION_WIDTH), dimensions
    )
    block_rows = min(block_rows, math.ceil(_BLOCK_VALUES / max_width))
    blocks_df = stage(_build_grid_blocks(nodes_df, axes, epsilon, block_rows), "blocks")
    candidate_pairs_df, inferred_links_df = join_intervals(
        blocks_df, axes.shape[1], max_distance
    )
    contents_df = blocks_df.select("block", struct("nodes", "copies", "vectors"))
    # Partition by right block so each stays in one task while its left blocks are streamed.
    with_left_df = candidate_pairs_df.join(contents_df.toDF("one", "left"), "one")
    repartitioned_df = with_left_df.repartition(
        get_shuffle_partitions(nodes_df.sparkSession), "other"
    )
    block_pairs_df = repartitioned_df.join(contents_df.toDF("other", "right"), "other")
    compare_blocks = partial(_join_blocks, axes, epsilon, min_cosine)
    computed_links_df = block_pairs_df.mapInArrow(
        compare_blocks, "node bigint, links bigint, root bigint"
    )
    return stage(computed_links_df.unionByName(inferred_links_df), "links")


def _compute_principal_axes(
    nodes_df: DataFrame, width: int, num_axes: int
) -> np.ndarray:
    """Return the top PCA axes of all distinct unit vectors as orthonormal columns."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_rows(batch["embedding"], width), np.ones(len(batch))]
            )
            sums += augmented.T @ augmented
        yield pa.record_batch({"place": np.arange(sums.size), "sum": sums.ravel()})

    partial_sums_df = nodes_df.select("embedding").mapInArrow(
        compute_moments, "place bigint, sum double"
    )
    totals = partial_sums_df.groupBy("place").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.zeros((width + 1, width + 1))
    sums.flat[totals["place"].to_numpy()] = totals["sum"].to_numpy()
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def _normalize_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize variable-length vectors, then truncate or zero-pad them to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = positions_within_runs(lengths)
    values /= np.sqrt(np.bincount(rows, values * values))[rows]
    normalized = np.zeros((len(vectors), width))
    in_bounds = columns < width
    normalized[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return normalized


def _project_vectors(vectors: pa.Array, axes: np.ndarray) -> np.ndarray:
    return _normalize_rows(vectors, len(axes)) @ axes


def _build_grid_blocks(
    nodes_df: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    dimensions = axes.shape[1]
    schema = StructType.fromDDL(
        "block bigint, group string, node bigint, rows bigint, low array<double>, "
        "high array<double>, centre array<double>, radius double, nodes array<bigint>, "
        f"copies array<bigint>, vectors array<{nodes_df.schema['embedding'].dataType.simpleString()}>"
    )

    def compute_grid_cells(vectors: pa.Array) -> pa.Array:
        cell_coords = np.floor(_project_vectors(vectors, axes) / epsilon).astype(
            np.int32
        )
        return list_array(cell_coords.ravel(), [dimensions] * len(vectors))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, lengths in split_into_blocks(batches, "group", block_rows):
            points, starts = (
                _project_vectors(batch["embedding"], axes),
                np.cumsum(lengths) - lengths,
            )
            bounds = [
                list_array(
                    reducer.reduceat(points, starts).ravel(), [dimensions] * len(ids)
                )
                for reducer in (np.minimum, np.maximum)
            ]
            contents = [
                list_array(batch[name], lengths)
                for name in ("node", "copies", "embedding")
            ]
            spheres = map(
                pa.array,
                zip(*[_bounding_sphere(vectors.values) for vectors in contents[-1]]),
            )
            first_values = [batch[name].take(starts) for name in ("group", "node")]
            row_counts = np.add.reduceat(batch["copies"].to_numpy(), starts)
            yield pa.record_batch(
                [ids, *first_values, row_counts, *bounds, *spheres, *contents],
                schema.names,
            )

    cell = arrow_udf(compute_grid_cells, "array<int>")("embedding").alias("cell")
    grid_df = nodes_df.select("group", cell, "node", "copies", "embedding")
    return (
        range_partition_and_sort(grid_df, ["group", "cell", "node"])
        .drop("cell")
        .mapInArrow(build_blocks, schema)
    )


def _bounding_sphere(vectors: pa.Array) -> tuple[np.ndarray, float]:
    """Return the centre and radius of a sphere enclosing the L2-normalized vectors."""
    unit_vectors = as_matrix(vectors)
    unit_vectors /= np.sqrt(squared_norms(unit_vectors))[:, None]
    centre = unit_vectors.mean(axis=0)
    return centre, math.sqrt(squared_norms(unit_vectors - centre).max())


class _Block:
    def __init__(self, content: pa.StructScalar, axes: np.ndarray) -> None:
        self.nodes, self.copies = (
            content[name].values.to_numpy() for name in ("nodes", "copies")
        )
        self.vectors = as_matrix(content["vectors"].values)
        self.norms = np.sqrt(squared_norms(self.vectors))
        width = min(len(axes), self.vectors.shape[1])
        self.points = self.vectors[:, :width] @ axes[:width] / self.norms[:, None]


def _join_blocks(
    axes: np.ndarray,
    epsilon: float,
    min_cosine: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_id, right_id, *contents in zip(
            *(batch[n] for n in ("one", "other", "left", "right"))
        ):
            left = _Block(contents[0], axes)
            right = left if left_id == right_id else _Block(contents[1], axes)
            yield _find_block_links(left, right, epsilon, min_cosine)


def _find_block_links(
    left: _Block, right: _Block, epsilon: float, min_cosine: float
) -> pa.RecordBatch:
    # Right row indices follow the left ones, unless the block is joined with itself.
    right_offset = 0 if left is right else len(left.nodes)
    nodes = np.concatenate([left.nodes[:right_offset], right.nodes])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    full_slices = slice(0, len(left.nodes)), slice(0, len(right.nodes))
    for left_slice, right_slice in _find_candidate_intervals(
        left, right, *full_slices, epsilon
    ):
        dot_products = left.vectors[left_slice] @ right.vectors[right_slice].T
        adjacency = (
            dot_products / np.outer(left.norms[left_slice], right.norms[right_slice])
            >= min_cosine
        )
        if left is right and left_slice == right_slice:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            offset_slice = slice(
                right_offset + right_slice.start, right_offset + right_slice.stop
            )
            link_counts[left_slice] += adjacency @ right.copies[right_slice]
            link_counts[offset_slice] += left.copies[left_slice] @ adjacency
            roots = _merge_components(roots, left_slice, offset_slice, adjacency)
    result = pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    )
    return result.filter(link_counts > 0)


def _merge_components(
    roots: np.ndarray, left_slice: slice, right_slice: slice, adjacency: np.ndarray
) -> np.ndarray:
    """Return ``roots`` after merging the components connected by ``adjacency``.

    Each iteration takes one cross-component edge per row and column.
    """
    while (
        cross_edges := adjacency & (roots[left_slice, None] != roots[right_slice])
    ).any():
        rows = np.flatnonzero(cross_edges.any(axis=1))
        columns = np.flatnonzero(cross_edges.any(axis=0))
        src = np.append(rows, cross_edges.argmax(axis=0)[columns])
        dst = np.append(cross_edges.argmax(axis=1)[rows], columns)
        old_roots, new_roots = find_component_roots(
            roots[left_slice][src], roots[right_slice][dst]
        )
        root_mapping = np.arange(len(roots))
        root_mapping[old_roots] = new_roots
        roots = root_mapping[roots]
    return roots


def _find_candidate_intervals(
    left: _Block, right: _Block, left_slice: slice, right_slice: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield each pair of leaf subintervals whose bounding boxes are within ``epsilon``, once."""
    left_points = left.points[left_slice]
    right_points = right.points[right_slice]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    )
    if squared_norms(np.maximum(gaps, 0)) > epsilon**2:
        return
    if max(len(left_points), len(right_points)) <= _LEAF_ROWS:
        yield left_slice, right_slice
    elif left is right and left_slice == right_slice:
        for halves in combinations_with_replacement(_bisect_interval(left_slice), 2):
            yield from _find_candidate_intervals(left, right, *halves, epsilon)
    else:
        for halves in product(
            _bisect_interval(left_slice), _bisect_interval(right_slice)
        ):
            yield from _find_candidate_intervals(left, right, *halves, epsilon)


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
