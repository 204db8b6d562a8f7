"""Entry points that run each zone graph analysis on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from hailfare.network import zones
from hailfare.sources.dataset import Dataset


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip graph."""
    return zones.rank_zones(Dataset(spark, data_dir).trips())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest typical travel times between zones, including pairs with no direct trip."""
    return zones.compute_shortest_travel_times(Dataset(spark, data_dir).trips())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas that most trips stay within, and list each zone's area and borough."""
    dataset = Dataset(spark, data_dir)
    return zones.detect_service_areas(dataset.trips(), dataset.zones())
