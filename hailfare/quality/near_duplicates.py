"""Detect near-duplicate trips, recorded several times with slightly different timestamps.

Trips with the same vendor, route and distance are treated as (pickup, dropoff) points, in seconds.
The points are bucketed into grid cells small enough that all trips in a cell match. Since trip
keys are unique, the number of trips per cell is bounded regardless of data density, and only
neighbouring cells need to be compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.functions.clock import from_seconds, to_epoch_seconds
from hailfare.operators.components import connected_components
from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import materialize
from hailfare.transforms.trips import ROUTE

_BLOCKING_KEY = ("trip_distance", *ROUTE, "vendorid")
_AXES = ("pickup", "dropoff")

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Side length, in seconds, of the coarse tiles used to filter out isolated trips.
_TILE_SECONDS = 1024


def find_near_duplicate_groups(
    trips: DataFrame, tolerance_seconds: int = 15
) -> DataFrame:
    """Return near-duplicate trips with their group's size and the timestamps of its first trip.

    Two trips match if vendor, zones and distance are equal and both timestamps are within the
    tolerance. A group is a connected component of two or more trips, so grouping is transitive.
    """
    points = trips.dropna(subset=_BLOCKING_KEY).select(
        *_BLOCKING_KEY,
        *(to_epoch_seconds(f"{axis}_time").alias(axis) for axis in _AXES),
    )
    cells = materialize(
        _group_into_cells(
            _drop_isolated_points(points, tolerance_seconds), tolerance_seconds
        )
    )
    components = connected_components(_links(cells, tolerance_seconds))

    members = cells.join(components, "node", "left").select(
        F.coalesce("root", "node").alias("root"), "points"
    )
    group_sizes = members.groupBy("root").agg(
        F.sum(F.size("points")).alias("group_size")
    )
    duplicates = members.join(
        broadcast_if_small(group_sizes.filter("group_size > 1")), "root"
    )
    return duplicates.withColumn("point", F.explode("points")).select(
        "root.vendorid",
        *(from_seconds(f"point.{axis}").alias(f"{axis}_time") for axis in _AXES),
        *(from_seconds(f"root.{axis}").alias(f"group_{axis}_time") for axis in _AXES),
        "group_size",
    )


def _drop_isolated_points(points: DataFrame, tolerance: int) -> DataFrame:
    """Drop points that are alone in their tile and too far from its border to match across it."""

    def tile_index(seconds: Column) -> Column:
        return F.floor(seconds / _TILE_SECONDS)

    pickup, dropoff = (F.col(axis) for axis in _AXES)
    # One hash sorts faster than six columns, and collisions only retain extra points.
    tile_hash = F.xxhash64(tile_index(pickup), tile_index(dropoff), *_BLOCKING_KEY)
    shares_tile = F.count("*").over(Window.partitionBy(tile_hash)) > 1
    is_near_border = (
        tile_index(pickup - tolerance) != tile_index(pickup + tolerance)
    ) | (tile_index(dropoff - tolerance) != tile_index(dropoff + tolerance))
    return (
        points.withColumn("keep", shares_tile | is_near_border)
        .filter("keep")
        .drop("keep")
    )


def _group_into_cells(points: DataFrame, tolerance: int) -> DataFrame:
    """Collect points into one row per non-empty cell, with its first trip's key as ``node``."""
    cell_coords = [
        F.floor(F.col(axis) / (tolerance + 1)).alias(f"{axis}_cell") for axis in _AXES
    ]
    cell_points = F.collect_list(F.struct(*_AXES))
    cells = points.groupBy(*cell_coords, *_BLOCKING_KEY).agg(
        cell_points.alias("points")
    )
    first_point = (F.array_min("points")[axis].alias(axis) for axis in _AXES)
    return cells.withColumn("node", F.struct(*first_point, "vendorid"))


def _links(cells: DataFrame, tolerance: int) -> DataFrame:
    """Return edges between neighbouring cells that have a pair of trips within the tolerance."""
    offsets = F.array(*(F.lit(list(offset)) for offset in _NEIGHBOUR_OFFSETS))
    shifted_cells = cells.withColumn("step", F.explode(offsets)).select(
        (F.col("pickup_cell") + F.col("step")[0]).alias("pickup_cell"),
        (F.col("dropoff_cell") + F.col("step")[1]).alias("dropoff_cell"),
        *_BLOCKING_KEY,
        F.col("node").alias("a"),
        F.col("points").alias("visiting"),
    )

    def is_close(a: Column, b: Column) -> Column:
        return F.greatest(*(F.abs(a[axis] - b[axis]) for axis in _AXES)) <= tolerance

    neighbours = shifted_cells.join(
        cells, ["pickup_cell", "dropoff_cell", *_BLOCKING_KEY]
    )
    has_match = F.exists(
        "points", lambda a: F.exists("visiting", lambda b: is_close(a, b))
    )
    return neighbours.filter(has_match).select("a", F.col("node").alias("b"))
