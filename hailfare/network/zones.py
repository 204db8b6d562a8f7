"""PageRank, shortest travel times and community detection on the zone graph.

Each analysis scans the trips once, aggregates them to one row per route, and iterates on the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.functions.trips import duration_seconds
from hailfare.operators.communities import refine_communities
from hailfare.operators.ordered import lower_quantile, cumulative_value_counts
from hailfare.operators.pagerank import pagerank
from hailfare.operators.paths import cheapest_paths
from hailfare.storage.scratch import materialize
from hailfare.transforms.trips import ROUTE, filter_with_route


def rank_zones(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's trip-weighted PageRank, with its departure and arrival counts."""
    edges = materialize(
        filter_with_route(trips)
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
    ranked = pagerank(edges, damping).withColumnRenamed("node", "locationid")
    for endpoint, count_col in (("source", "departures"), ("target", "arrivals")):
        counts = edges.groupBy(F.col(endpoint).alias("locationid")).agg(
            F.sum("weight").alias(count_col)
        )
        ranked = ranked.join(counts, "locationid", "left").fillna(0, [count_col])
    return ranked


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, using median route duration as edge cost."""
    valid_trips = trips.filter(
        "dropoff_time > pickup_time AND pulocationid <> dolocationid"
    )
    medians = (
        cumulative_value_counts(valid_trips, ROUTE, duration_seconds())
        .groupBy(*ROUTE)
        .agg(lower_quantile(0.5))
    )
    edges = materialize(medians.toDF("source", "target", "cost"))

    paths = cheapest_paths(edges).toDF(
        "from_zone", "to_zone", "travel_seconds", "leg_count"
    )
    direct_routes = edges.toDF("from_zone", "to_zone", "direct_seconds")
    return paths.join(direct_routes, ["from_zone", "to_zone"], "left")


def detect_service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect zone communities that most trips stay within, using boroughs as the initial labels.

    Each community is identified by its smallest zone ID. Differences from the ``borough`` grouping
    show where traffic does not follow borough boundaries.
    """
    routes = trips.filter("pulocationid <> dolocationid").groupBy(*ROUTE).count()
    both_directions = F.stack(F.lit(2), *ROUTE, *reversed(ROUTE)).alias(
        "node", "neighbour"
    )
    edges = materialize(routes.select(both_directions, F.col("count").alias("weight")))

    nodes = edges.groupBy("node").agg(F.sum("weight").alias("trip_ends"))
    nodes = nodes.join(
        zones.select(F.col("locationid").alias("node"), "borough"), "node", "left"
    )
    # Wrap the borough in a struct so that nulls compare equal and form their own community.
    labels = refine_communities(
        edges, nodes.select("node", F.struct("borough").alias("community"))
    )

    community_ids = labels.groupBy("community").agg(F.min("node").alias("name"))
    labelled = nodes.join(labels, "node").join(community_ids, "community")
    return labelled.select(
        F.col("node").alias("locationid"),
        "borough",
        "trip_ends",
        F.col("name").alias("community"),
    )
