"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbline.llm.neighbours import (
    PRUNING_FACTOR,
    build_index,
    find_nearest_neighbours,
    compute_recall,
)
from kerbline.llm.vantage_tree import KnnSearch, VantageTree
from tests.comparison import assert_same_rows
from tests.made_up import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(ids, points, query_indices, k):
    for query in query_indices:
        distances = np.sqrt(np.square(points - points[query]).sum(axis=1))
        candidates = sorted(
            (distances[i], ids[i]) for i in range(len(ids)) if i != query
        )
        for rank, (distance, neighbour_id) in enumerate(candidates[:k], start=1):
            yield int(ids[query]), rank, int(neighbour_id), float(distance)


def build_sharded_trees(ids, points, shards):
    return [
        VantageTree.build(ids[i::shards], points[i::shards], 128) for i in range(shards)
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(seed=st.integers(0, 10**6), count=st.integers(1, 70), leaf=st.integers(1, 9))
def test_pruning_factor_one_is_exact_with_many_ties(seed, count, leaf):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(count)
    points = 1000 + 0.1 * rng.integers(4, size=(count, 2))
    shards = np.array_split(np.arange(count), min(1 + seed % 4, count))
    trees = [VantageTree.build(ids[shard], points[shard], leaf) for shard in shards]
    actual = KnnSearch(trees, ids, points, 5, 1.0).results()
    expected = brute_force_neighbours(ids, points, range(count), 5)
    assert list(zip(*actual)) == [
        (query, neighbour, distance) for query, _, neighbour, distance in expected
    ]


@pytest.mark.parametrize("shards", [1, 4])
@pytest.mark.parametrize("dims", [4, 8, 32])
def test_default_pruning_factor_reduces_comparisons_with_high_recall(dims, shards):
    points = np.random.default_rng(dims).normal(size=(4000, dims))
    ids = np.arange(4000)
    trees = [
        VantageTree.from_bytes(tree.to_bytes())
        for tree in build_sharded_trees(ids, points, shards)
    ]
    exact, approx = (
        KnnSearch(trees, ids[::20], points[::20], 10, f) for f in (1, PRUNING_FACTOR)
    )
    exact_pairs, approx_pairs = (
        set(zip(*search.results()[:2])) for search in (exact, approx)
    )
    assert len(exact_pairs & approx_pairs) >= 0.9 * len(exact_pairs)
    assert approx.compared <= exact.compared and (
        dims > 8 or approx.compared < exact.compared
    )
    assert np.all(approx.results()[2] <= PRUNING_FACTOR * exact.results()[2])


def test_pruning_bounds_are_shared_across_trees():
    points = np.random.default_rng(1).normal(size=(16_000, 4))
    ids = np.arange(16_000)
    trees = build_sharded_trees(ids, points, 8)
    search_args = (ids[::100], points[::100], 10, 1.0)
    independent_comparisons = sum(
        KnnSearch([tree], *search_args).compared for tree in trees
    )
    assert KnnSearch(trees, *search_args).compared < 0.9 * independent_comparisons


def test_duplicate_vectors_are_compared_once():
    ids = np.arange(5000)[::-1]
    points = np.ones((5000, 3))
    search = KnnSearch(
        build_sharded_trees(ids, points, 1), np.array([1, 4000]), points[:2], 3, 1.0
    )
    assert search.results()[1].tolist() == [0, 2, 3, 0, 1, 2] and search.compared == 2


def test_high_dimensional_vectors_reduce_rows_per_shard(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "1")
    vectors = spark.range(600).selectExpr(
        "id AS vec_id", "array_repeat(id + 1D, 4096) embedding"
    )
    assert build_index(vectors).count() == 3


@pytest.mark.parametrize("forest_trees", [1, 40, 1000])
def test_sharded_block_search_matches_brute_force(spark, forest_trees):
    points = np.random.default_rng(0).normal(size=(600, 5))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    invalid_vectors = (
        None,
        [],
        [0.0] * 5,
        [None, 1.0] * 2 + [1.0],
        [math.nan] * 5,
        [math.inf] * 5,
    )
    rows += [(1000 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        rows[20],
        rows[21],
        (None, rows[20][1]),
        (2000, [3.0, 4.0]),
        (2001, [6.0, 8.0]),
    ]
    vectors = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"dims": F.lit("a"), "part": F.lit("b")}
    )
    queries = vectors.filter("vec_id % 20 = 0")

    index = build_index(vectors, shard_rows=100, leaf_size=8)
    exact = find_nearest_neighbours(
        index, queries, factor=1, block_rows=10, forest_trees=forest_trees
    )
    expected = [
        *brute_force_neighbours(range(600), points, range(0, 600, 20), 10),
        (2000, 1, 2001, 5.0),
    ]
    assert_same_rows(exact.collect(), expected)
    assert compute_recall(find_nearest_neighbours(index, queries), exact) >= 0.9


def test_empty_input_returns_no_neighbours(spark):
    vectors = make_df(spark, [], VECTORS_SCHEMA)
    assert find_nearest_neighbours(build_index(vectors), vectors).isEmpty()
