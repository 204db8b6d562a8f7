"""Trip report queries, each run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from hailfare.analytics import (
    demand,
    durations,
    rain,
    revenue,
    routes,
    sketches,
    tips,
    true_weather,
    weather_impact,
)
from hailfare.functions.trips import duration_band
from hailfare.operators.sampling import stratified_sample
from hailfare.sources.dataset import Dataset
from hailfare.transforms.trips import TRIP_COLUMNS, TRIP_KEY


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of trip durations in five-minute bins."""
    return durations.compute_histogram(Dataset(spark, data_dir).trip_keys())


def duration_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duration skew: shares of short, typical and long trips, mean and median."""
    return durations.shares(Dataset(spark, data_dir).trip_keys())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations per pickup zone and citywide."""
    return durations.approximate_quantiles(Dataset(spark, data_dir).trips())


def tip_by_duration_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip percent for short, medium and long trip durations."""
    band = duration_band("trip_duration").alias("duration_band")
    return tips.aggregate_tips_by(Dataset(spark, data_dir).facts(), band)


def tip_by_distance_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip percent for short, medium and long trip distances."""
    return tips.aggregate_tips_by(Dataset(spark, data_dir).facts(), "distance_bin")


def distance_tip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between trip distance and tip percent."""
    return tips.compute_distance_correlation(Dataset(spark, data_dir).trips())


def tip_weather_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tips in each weather class with clear-weather tips using Welch's t-statistic."""
    data = Dataset(spark, data_dir)
    return tips.compute_weather_significance(data.facts(), data.city_readings())


def tip_quartiles_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip percent quartiles and the share of zero-tip trips per payment type."""
    return tips.quartiles_by_payment(Dataset(spark, data_dir).facts())


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour of day, ranked to show the peak hour."""
    return demand.count_trips_by_hour(Dataset(spark, data_dir).trip_keys())


def high_value_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours of day by the number of clean trips with a total amount above 50."""
    return demand.count_high_value_trips_by_hour(Dataset(spark, data_dir).clean_trips())


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot trip counts for each pickup zone, with hours as rows and weekdays as columns."""
    return demand.pivot_demand_by_weekday(Dataset(spark, data_dir).trips())


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily pickups per zone, with a 7-day mean, weekly change and month-to-date total."""
    return demand.compute_daily_trend(Dataset(spark, data_dir).trips())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle flow (arrivals minus departures) per zone and hour."""
    return demand.compute_net_flow(Dataset(spark, data_dir).trips())


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per hour as a measure of required fleet size."""
    return demand.compute_peak_concurrency(Dataset(spark, data_dir).trips_by_time())


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of clean trips, with median duration and revenue."""
    return routes.build_route_matrix(Dataset(spark, data_dir).clean_trips())


def top_routes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes for each hour of day."""
    data = Dataset(spark, data_dir)
    return routes.get_top_routes_by_hour(data.trips(), data.zones())


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is an outlier for their route."""
    return routes.find_duration_outliers(Dataset(spark, data_dir).trips())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes by their share of raw records."""
    return routes.find_heavy_hitter_routes(Dataset(spark, data_dir).records())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and tips of clean trips by month, borough and payment type."""
    data = Dataset(spark, data_dir)
    return revenue.rollup(data.clean_trips(), data.zones())


def weather_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean duration and mean tip percent by weather class."""
    data = Dataset(spark, data_dir)
    return weather_impact.summarise_by_weather_class(data.facts(), data.city_readings())


def trips_by_weather_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by weather class and wind band."""
    data = Dataset(spark, data_dir)
    return weather_impact.count_by_class_and_wind(
        data.trip_keys(), data.city_readings()
    )


def temperature_at_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature during the busiest hour of day."""
    data = Dataset(spark, data_dir)
    return weather_impact.compute_peak_hour_temperature(
        data.trip_keys(), data.city_readings()
    )


def zone_demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickups per hour for each zone and weather class."""
    data = Dataset(spark, data_dir)
    return weather_impact.compute_zone_demand(data.trips(), data.city_readings())


def trip_rain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's rain exposure from pickup to dropoff."""
    data = Dataset(spark, data_dir)
    return rain.compute_rain_exposure(data.trip_keys(), data.city_readings())


def rain_onset_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand lift from three hours before rain onset to six hours after."""
    data = Dataset(spark, data_dir)
    return true_weather.demand_around_rain_onset(data.records(), data.city_readings())


def demand_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand in five-degree temperature bands with the hour-of-week baseline."""
    data = Dataset(spark, data_dir)
    return true_weather.demand_by_temperature(data.records(), data.city_readings())


def borough_speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average speed per pickup borough and weather class with clear-weather speed."""
    data = Dataset(spark, data_dir)
    return true_weather.speed_by_borough(
        data.trips(), data.city_readings(), data.zones()
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-file sketches and use them to estimate distinct trip and route counts."""
    data = Dataset(spark, data_dir)
    table = data.new_warehouse().table(sketches.FILE_SKETCHES)
    table.insert_new(sketches.build_file_sketches(data.records()))
    return sketches.estimate_by_scope(table.read())


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample stratified by pickup zone, weighted to estimate totals."""
    trips = (
        Dataset(spark, data_dir)
        .trips()
        .select(*TRIP_COLUMNS, "pulocationid", "total_amount")
    )
    return stratified_sample(trips, "pulocationid", TRIP_KEY, one_in=100)
