"""Tests for cover tree invariants, pruning and exact top-k search."""

from itertools import combinations, zip_longest

import numpy as np
import pytest

from hailfare.llm.cover_tree import CoverTree, DualTreeSearch
from hailfare.llm.top_k import top_inner_products
from hailfare.operators.frames import create_local_df
from tests.llm.build import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, data, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def make_clustered_vectors(count, dimensions, spread, scale=300):
    rng = np.random.default_rng(dimensions)
    centres = rng.integers(-scale, scale, (12, dimensions))
    noise = rng.integers(-spread, spread + 1, (count, dimensions))
    return centres[rng.integers(12, size=count)] + noise


def test_nesting_covering_and_separation_invariants():
    vectors = make_clustered_vectors(400, 3, 20)
    tree = CoverTree.from_bytes(CoverTree.build(np.arange(400), vectors).to_bytes())

    def check_subtree(node):
        children = range(
            tree.first_child[node], tree.first_child[node] + tree.children[node]
        )
        leaf_points = [
            point for child in children for point in check_subtree(child)
        ] or [tree.point[node]]
        distances = np.linalg.norm(
            vectors[leaf_points] - vectors[tree.point[node]], axis=1
        )
        assert (
            leaf_points[0] == tree.point[node] and distances.max() <= tree.radius[node]
        )
        for a, b in combinations(vectors[tree.point[children]], 2):
            assert np.linalg.norm(a - b) >= distances.max() / 2
        return leaf_points

    assert sorted(check_subtree(0)) == list(range(400))


@pytest.mark.parametrize(
    ("dimensions", "spread", "scale", "most_work"),
    [
        (3, 30, 300, 0.2),
        (32, 5, 300, 0.2),
        (64, 900, 300, 2),
        (2, 1, 2, 2),
        (4, 1, 10**9, 2),
    ],
)
def test_dual_tree_search_is_exact_and_prunes_clusters(
    dimensions, spread, scale, most_work
):
    vectors = make_clustered_vectors(900, dimensions, spread, scale)
    ids = np.arange(900)
    trees = (CoverTree.build(ids[::step], vectors[::step]) for step in (15, 1))
    search = DualTreeSearch(*trees, 5, np.full(60, -np.inf))
    rows = list(enumerate(vectors.tolist()))
    expected = [
        [query_id, *hit] for query_id, _, *hit in reference_top_k(rows[::15], rows, 5)
    ]
    assert sorted(search.hits().tolist()) == sorted(expected)
    assert search.evaluations < most_work * 60 * 900


def test_blocked_search_handles_skew_from_duplicate_vectors(spark):
    vectors = make_clustered_vectors(900, 8, 40)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    queries_df, data_df = (
        create_local_df(spark, subset, VECTOR_SCHEMA) for subset in (rows[::7], rows)
    )
    actual = top_inner_products(queries_df, data_df, 5, block_rows=40).collect()
    assert sorted(actual) == list(reference_top_k(rows[::7], rows, 5))


def test_handles_duplicates_invalid_rows_and_empty_input(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [0, 0, 0]), (3, [-4]), (4, [])]
    bad_rows = [
        (1, [1, 2, 3]),
        (None, [9, 9, 9]),
        (5, None),
        (6, [7, None, 7]),
        (7, [2**40, 0, 0]),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, valid_rows + bad_rows, VECTOR_SCHEMA),
        "score",
        "rank",
        "cell",
    )
    assert sorted(top_inner_products(df, df, 5).collect()) == list(
        reference_top_k(valid_rows, valid_rows, 5)
    )
    assert (
        top_inner_products(df, create_local_df(spark, [], VECTOR_SCHEMA), 5).collect()
        == []
    )
