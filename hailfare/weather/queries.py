"""Entry points that run each weather report on the feed in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from hailfare.sources.dataset import Dataset
from hailfare.weather import daily, hourly, repair


def weather_latest_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city and hour."""
    return hourly.latest_per_city_hour(Dataset(spark, data_dir).feed_readings())


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's runs of missing hours, where an hourly join would find no reading."""
    return hourly.find_hourly_gaps(Dataset(spark, data_dir).feed_readings())


def weather_hourly_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures hourly, interpolating gaps of up to six hours."""
    return hourly.interpolate_temperatures(Dataset(spark, data_dir).feed_readings())


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature range, maximum wind speed and conditions per city and day."""
    return daily.daily_summary(Dataset(spark, data_dir).feed_readings())


def weather_readings_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair Kelvin values, zero timestamps and inconsistent spellings, listing repairs per row."""
    return repair.repair_readings(Dataset(spark, data_dir).feed_readings())
