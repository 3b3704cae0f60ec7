from __future__ import annotations

import math

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.expected import NEAR_DUPLICATE_EMBEDDINGS
from starloom.llm.grid_join import find_near_duplicate_vectors
from starloom.llm.intervals import join_intervals
from starloom.llm.tables import EMBEDDINGS
from tests.awkward_data import write_tables
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, get_data_dir, make_df, collect_sorted_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def test_sample_embeddings_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    result = queries.near_duplicate_embeddings(spark, data_dir)
    assert_matches_sql(result, NEAR_DUPLICATE_EMBEDDINGS, data_dir)


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_handles_clusters_chains_duplicates_and_invalid_vectors(
    spark, no_broadcast, tmp_path, block_rows
):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 6)) * [3, 2, 1, 1, 0.3, 0.1]
    points = centres[rng.integers(40, size=2600)] + rng.normal(size=(2600, 6)) * 0.9
    chain = [[math.cos(step * 0.19), math.sin(step * 0.19)] for step in range(12)]
    labelled_vectors = [
        *[(point, n % 9 // 8) for n, point in enumerate(points.tolist())],
        *[(points[0].tolist(), 0)] * 40,
        *[([5 * x for x in points[0]], label) for label in (0, 1, None, None)],
        *[(vector, 0) for vector in chain + INVALID_VECTORS * 2],
    ]
    rows = [(n * 7919 % 10007 - 500, *row) for n, row in enumerate(labelled_vectors)]
    write_tables(tmp_path, {EMBEDDINGS: rows})

    df = with_conflicting_columns(EMBEDDINGS.read(spark, str(tmp_path)))
    result = find_near_duplicate_vectors(df, block_rows=block_rows)
    assert_matches_sql(result, NEAR_DUPLICATE_EMBEDDINGS, str(tmp_path))


def test_handles_duplicate_and_null_ids_without_grouping_column(spark):
    rows = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 2),
        (None, [1.0, 0.1], None),
        (None, [0.0, 1.0], 1),
    ]
    df = make_df(spark, rows, EMBEDDINGS.columns)
    expected = [
        (None, 0, None, True),
        (None, 2, 3, False),
        (3, 2, 3, True),
        (3, 2, 3, True),
    ]
    assert collect_sorted_rows(find_near_duplicate_vectors(df, within=None)) == expected
    assert collect_sorted_rows(find_near_duplicate_vectors(df.limit(0))) == []


def test_dense_clusters_with_outliers_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(1)
    # The first two clusters are fully connected; the third connects to only part of the second.
    angles = np.repeat([0.0, 0.15, 0.35, 1.5], 300)
    noise_scales = np.tile([0.002] * 280 + [0.08] * 20, 4)[:, None]
    directions = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((1200, 3))])
    points = (directions + rng.normal(size=(1200, 5)) * noise_scales).tolist()
    rows = [(n, point, 0) for n, point in enumerate(points + points[::7] * 2)]
    write_tables(tmp_path, {EMBEDDINGS: rows})

    result = find_near_duplicate_vectors(
        EMBEDDINGS.read(spark, str(tmp_path)), block_rows=2
    )
    assert_matches_sql(result, NEAR_DUPLICATE_EMBEDDINGS, str(tmp_path))


def make_collinear_blocks(spark, step: float):
    """Build 3,000 blocks along one axis, each with one unique vector and one that occurs twice."""
    return spark.range(3000).selectExpr(
        "id AS block",
        "'g' AS group",
        f"array(id * {step}d) AS low",
        f"array((id + 0.9d) * {step}d) AS high",
        f"array((id + 0.45d) * {step}d) AS centre",
        f"0.45d * {step}d AS radius",
        "array(2 * id, 2 * id + 1) AS nodes",
        "array(1L, 2L) AS copies",
        "2 * id AS node",
        "3L AS rows",
    )


def test_distant_blocks_are_never_paired(spark):
    pairs_df, resolved_df = join_intervals(
        make_collinear_blocks(spark, 1.0), dimensions=1, epsilon=0.2
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b) for a in range(3000) for b in (a, a + 1) if b < 3000
    ]
    assert collect_sorted_rows(resolved_df) == []


def test_counts_dense_cluster_links_without_enumerating_pairs(spark):
    pairs_df, resolved_df = join_intervals(
        make_collinear_blocks(spark, 0.00001), dimensions=1, epsilon=0.2
    )
    assert collect_sorted_rows(pairs_df) == []
    actual = collect_sorted_rows(resolved_df)
    assert len(actual) < 6100
    link_counts = [(node, link_count) for node, link_count, _ in actual if link_count]
    assert link_counts == [(node, 8999 - node % 2) for node in range(6000)]
