"""Tests for vantage-point tree search against brute-force k-NN."""

import math

import numpy as np
import pytest

from seatmeter.llm.neighbours import VantageIndex
from seatmeter.llm.vantage_tree import Nearest, Regions, VantageTree
from seatmeter.session import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def generate_clustered_points(n_points, dimensions):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(20, dimensions))
    return centres[rng.integers(0, 20, n_points)] + rng.normal(
        0, 0.3, (n_points, dimensions)
    )


def brute_force_knn(points, k=10):
    for query_id in range(0, len(points), 100):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def search_neighbours(spark, points, **options):
    df = vectors(spark, enumerate(points.tolist()))
    index = VantageIndex.build(df, numbers_per_tree=points.size // 4)
    return sorted(
        map(tuple, index.search(df.filter("vec_id % 100 = 0"), **options).collect())
    )


def test_unrelaxed_search_is_exact_with_tied_distances(spark, any_scale):
    grid_points = np.random.default_rng(0).integers(1, 8, (3000, 3)).astype(float)
    grid_points[::3] = grid_points[0]
    assert search_neighbours(spark, grid_points, relaxation=1) == list(
        brute_force_knn(grid_points)
    )


@pytest.mark.parametrize(
    ("blocks_per_panel", "trees_per_lane"), [(128, 64), (2, 64), (5, 1)]
)
def test_every_query_block_searches_all_candidate_trees(
    spark, monkeypatch, blocks_per_panel, trees_per_lane
):
    monkeypatch.setattr("seatmeter.llm.neighbours.NUMBERS_PER_QUERY_BLOCK", 40)
    monkeypatch.setattr("seatmeter.llm.neighbours.BLOCKS_PER_PANEL", blocks_per_panel)
    monkeypatch.setattr("seatmeter.llm.neighbours.TREES_PER_LANE", trees_per_lane)
    points = generate_clustered_points(2000, 8)
    assert search_neighbours(spark, points, relaxation=1) == list(
        brute_force_knn(points)
    )


@pytest.mark.parametrize("dimensions", [4, 16, 64])
def test_default_relaxation_achieves_90_percent_recall(spark, dimensions):
    points = generate_clustered_points(6000, dimensions)
    actual = search_neighbours(spark, points)
    expected = list(brute_force_knn(points))
    assert len(
        {row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        exact_row[3] <= row[3] <= 2 * exact_row[3]
        for row, exact_row in zip(actual, expected, strict=True)
    )


@pytest.mark.parametrize(
    ("relaxation", "least", "most"), [(2, 0.9, 1), (1000, 0.2, 0.99)]
)
def test_reported_recall_matches_brute_force(spark, set_conf, relaxation, least, most):
    # With a single partition all trees are searched together, which makes the relaxed bound tightest.
    set_conf("spark.sql.shuffle.partitions", "1")
    points = generate_clustered_points(6000, 4)
    df = vectors(spark, enumerate(points.tolist()))
    index = VantageIndex.build(df, numbers_per_tree=points.size // 4)
    queries = df.filter("vec_id % 100 = 0")
    retrieved_pairs = {
        (row.query_id, row.vec_id)
        for row in index.search(queries, relaxation=relaxation).collect()
    }
    recall = np.mean([row[0:3:2] in retrieved_pairs for row in brute_force_knn(points)])
    assert index.recall(queries, relaxation=relaxation) == pytest.approx(recall)
    assert least <= recall <= most


def test_higher_relaxation_reduces_comparisons():
    points = generate_clustered_points(4000, 8)
    tree = VantageTree.build(np.arange(4000), points)
    comparisons = []
    for relaxation in (1, 2, 8):
        nearest = Nearest(np.arange(50), points[:50], 10, skip_own_id=True)
        tree.search(nearest, relaxation)
        comparisons.append(nearest.comparisons)
    assert 50 * 4000 / 2 > comparisons[0] > comparisons[1] > comparisons[2]


def test_regions_are_balanced_and_pruned_without_losing_neighbours():
    points = generate_clustered_points(20_000, 3)
    regions = Regions.fit(points[::4], levels=6)
    region_ids = regions.homes(points)
    queries = points[:100]
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    radii = np.sort(distances)[:, 10]
    probes = {
        (query_id, region)
        for region, query_ids in regions.within(queries, radii)
        for query_id in query_ids
    }
    assert probes >= {
        (query_id, region_ids[vec_id])
        for query_id, vec_id in np.argwhere(distances <= radii[:, None])
    }
    assert len(probes) < 4 * len(queries)
    assert np.bincount(region_ids).max() < 1.5 * len(points) / 64


def test_saved_multi_region_index_is_exact_for_external_queries_and_mixed_dimensions(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.shuffle.partitions", "8")
    points = [
        *generate_clustered_points(300, 2),
        *generate_clustered_points(300, 5),
        *[np.ones(2)] * 300,
        *generate_clustered_points(4, 9),
    ]
    df = vectors(
        spark, [(vec_id, point.tolist()) for vec_id, point in enumerate(points)]
    )
    VantageIndex.build(df, numbers_per_tree=200).trees.write.parquet(
        str(tmp_path / "index")
    )
    trees = spark.read.parquet(str(tmp_path / "index"))
    assert trees.select("region").distinct().count() > 4
    assert max(len(tree.points) for tree in trees.collect()) < 8 * 2 * 200

    queries = [
        np.full(dimensions, value)
        for dimensions in (2, 5, 9, 11)
        for value in (1.0, -0.5, 40.0)
    ]
    expected = []
    for query_id, query in enumerate(queries):
        candidates = [
            (math.dist(query, vec), vec_id)
            for vec_id, vec in enumerate(points)
            if len(vec) == len(query)
        ]
        expected += [
            (query_id, rank, vec_id)
            for rank, (_, vec_id) in enumerate(sorted(candidates)[:10], 1)
        ]
    queries_df = vectors(
        spark, [(query_id, query.tolist()) for query_id, query in enumerate(queries)]
    )
    result = VantageIndex(trees).search(queries_df, relaxation=1, skip_own_id=False)
    assert sorted(row[:3] for row in result.collect()) == expected


def test_distance_is_correct_when_squared_distance_overflows(spark):
    df = vectors(spark, [(0, [3e200, 0.0]), (1, [0.0, 4e200]), (2, [3e200, 2.0])])
    neighbours = sorted(
        VantageIndex.build(df).search(df.filter("vec_id = 0")).collect()
    )
    assert [(row.vec_id, row.score) for row in neighbours] == [
        (2, 2.0),
        (1, pytest.approx(5e200)),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [2.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [-1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.1]),
        *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    df = with_conflicting_columns(vectors(spark, rows))
    result = VantageIndex.build(df).search(df.filter("vec_id % 100 = 0"))
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 1, 5.0),
        (0, 3, 1, 5.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = vectors(spark, [])
    df = vectors(spark, [(1, [1.0])])
    assert (
        VantageIndex.build(empty_df).search(df).collect()
        == VantageIndex.build(df).search(empty_df).collect()
        == []
    )
    assert VantageIndex.build(empty_df).recall(df) == 1
