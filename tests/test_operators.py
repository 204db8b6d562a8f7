"""Tests that compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailfare.operators.asof import as_of_join
from hailfare.operators.communities import refine_communities
from hailfare.operators.components import connected_components
from hailfare.operators.frames import create_local_df
from hailfare.operators.ordered import lower_quantile, quantile, cumulative_value_counts
from hailfare.operators.pagerank import pagerank
from hailfare.operators.paths import cheapest_paths
from hailfare.operators.sampling import stratified_sample
from tests import brute_force
from tests.compare import values


@pytest.fixture
def draw():
    return random.Random(3)


def test_quantiles_are_exact_across_blocks(spark, draw):
    groups = {
        1: [5],
        2: [7, 7, 7, 8],
        3: [draw.randrange(-(10**7), 10**7) for _ in range(101)] + [0] * 50,
    }
    rows = [
        (group, value)
        for group, group_values in groups.items()
        for value in group_values
    ]
    cumulative_df = cumulative_value_counts(
        create_local_df(spark, rows, "g int, x bigint"), ["g"], "x"
    )
    actual = (
        cumulative_df.groupBy("g")
        .agg(quantile(0.25), quantile(0.9), lower_quantile(0.8))
        .collect()
    )
    assert len(actual) == len(groups)
    for group, p25, p90, lower_p80 in actual:
        assert [p25, p90] == pytest.approx(np.quantile(groups[group], [0.25, 0.9]))
        assert lower_p80 == np.quantile(groups[group], 0.8, method="lower")


def test_as_of_join_matches_latest_event_within_max_age(spark, draw):
    event_times = draw.sample(range(-200, 200), 20)
    timestamps = range(-250, 250)
    left_df = create_local_df(
        spark, [(timestamp,) for timestamp in timestamps], "t bigint"
    )
    events_df = create_local_df(
        spark, [(event_time,) for event_time in event_times], "e bigint"
    )
    assert values(
        as_of_join(left_df, "t", events_df, "e", max_age=25, bucket=10), "t", "e"
    ) == [
        (t, max((e for e in event_times if 0 <= t - e <= 25), default=None))
        for t in timestamps
    ]


def test_connected_components_on_shuffled_chain_and_star_graphs(spark, draw):
    chain = draw.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, 200) for leaf in range(100, 130)),
    ]
    roots_df = connected_components(
        create_local_df(spark, [*edges, (300, 300)], "a int, b int")
    )
    assert values(roots_df, "node", "root") == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in (*range(101, 130), 200)),
    ]


def test_pagerank_with_dangling_nodes(spark, draw):
    weights = Counter((draw.randrange(10), draw.randrange(13)) for _ in range(60))
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_local_df(
        spark, rows, "source bigint, target bigint, weight bigint"
    )
    scores_df = pagerank(edges_df, damping=0.5, tolerance=1e-6)
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(weights, 0.5), abs=1e-6
    )


def test_cheapest_paths_prefer_fewer_hops_at_equal_cost(spark, draw):
    costs = {(node, node + 1): 1 for node in range(20)} | {(3, 6): 3, (50, 51): 4}
    costs |= {
        tuple(draw.sample(range(30), 2)): draw.randrange(20, 40) for _ in range(15)
    }
    rows = [(*edge, cost) for edge, cost in costs.items()]
    paths_df = cheapest_paths(
        create_local_df(spark, rows, "source bigint, target bigint, cost bigint")
    )
    actual = {
        (source, target): (cost, hops)
        for source, target, cost, hops in paths_df.collect()
    }
    assert actual == brute_force.cheapest_paths(costs)


def test_refine_communities_recovers_cliques_from_singletons(spark):
    cliques = [range(start, start + 4) for start in (0, 4, 8)]
    edges = [(a, b) for clique in cliques for a in clique for b in clique if a < b]
    edges += [(3, 4), (7, 8)]
    rows = [
        (*directed_edge, 1) for edge in edges for directed_edge in (edge, edge[::-1])
    ]
    edges_df = create_local_df(spark, rows, "node int, neighbour int, weight bigint")
    singletons_df = create_local_df(
        spark, [(node, node) for node in range(12)], "node int, community int"
    )

    members = F.sort_array(F.collect_list("node")).alias("members")
    communities_df = (
        refine_communities(edges_df, singletons_df).groupBy("community").agg(members)
    )
    assert values(communities_df, "members") == [list(clique) for clique in cliques]


def test_stratified_sample_has_exact_sizes_and_is_order_independent(spark, draw):
    stratum_sizes = {None: 11, 1: 1, 2: 10, 3: 20_001}
    rows = list(
        enumerate(
            stratum for stratum, size in stratum_sizes.items() for _ in range(size)
        )
    )

    def collect_sample(rows):
        df = create_local_df(spark, rows, "id bigint, stratum int")
        return values(
            stratified_sample(df, "stratum", ["id"], 10), "id", "stratum", "weight"
        )

    sampled_rows = collect_sample(rows)
    assert sampled_rows == collect_sample(draw.sample(rows, len(rows)))
    assert Counter(stratum for _, stratum, _ in sampled_rows) == {
        stratum: ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert sum(weight for _, _, weight in sampled_rows) == pytest.approx(len(rows))
