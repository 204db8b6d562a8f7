"""Tests that compare zone graph queries with brute-force reference implementations."""

from itertools import combinations

import numpy as np
import pytest

from hailfare.network import queries
from tests import brute_force
from tests.compare import reference_trips

ROUTE = ["pulocationid", "dolocationid"]


@pytest.fixture(scope="module")
def trips(odd_data):
    return reference_trips(odd_data.folder).dropna(subset=ROUTE)


def test_zone_rank(spark, odd_data, trips):
    zones = queries.zone_rank(spark, odd_data.folder).toPandas().set_index("locationid")
    expected = brute_force.pagerank(trips.groupby(ROUTE).size().to_dict(), damping=0.85)
    assert zones.score.to_dict() == pytest.approx(expected, abs=1e-12)
    for counts, zone_col in zip((zones.departures, zones.arrivals), ROUTE, strict=True):
        assert counts[counts != 0].to_dict() == trips[zone_col].value_counts().to_dict()


def test_travel_times(spark, odd_data, trips):
    interzone_trips = trips.query("seconds > 0 and pulocationid != dolocationid")
    direct_times = (
        interzone_trips.groupby(ROUTE)
        .seconds.quantile(0.5, interpolation="lower")
        .to_dict()
    )
    paths = brute_force.cheapest_paths(direct_times)
    expected = sorted(
        (*route, *cost_and_hops, direct_times.get(route))
        for route, cost_and_hops in paths.items()
    )
    assert (
        sorted(queries.zone_travel_times(spark, odd_data.folder).collect()) == expected
    )


def test_no_node_move_or_community_merge_improves_modularity(spark, odd_data, trips):
    assignments = (
        queries.zone_communities(spark, odd_data.folder)
        .toPandas()
        .sort_values("locationid")
    )
    interzone_trips = trips.query("pulocationid != dolocationid")
    zones, adjacency = brute_force.as_matrix(
        interzone_trips.groupby(ROUTE).size().to_dict()
    )
    assert assignments.locationid.tolist() == zones
    assert (
        assignments.trip_ends.tolist() == (adjacency + adjacency.T).sum(axis=1).tolist()
    )
    assert assignments.community.equals(
        assignments.groupby("community").locationid.transform("min")
    )

    def modularity(labels):
        return brute_force.modularity(
            (adjacency + adjacency.T) / (2 * len(interzone_trips)), labels
        )

    labels = assignments.community.to_numpy()
    communities = assignments.community.unique()
    moves = [
        np.where(assignments.locationid == zone, target, labels)
        for zone in zones
        for target in communities
    ]
    merges = [
        np.where(labels == source, target, labels)
        for source, target in combinations(communities, 2)
    ]
    assert max(map(modularity, moves + merges)) <= modularity(labels) + 1e-4
    assert modularity(labels) >= modularity(assignments.borough.factorize()[0])
