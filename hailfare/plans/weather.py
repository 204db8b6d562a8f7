"""The weather pipeline, triggered by new documents independently of trip deliveries."""

from hailfare.jobs.weather import WeatherInput, load_weather
from hailfare.models.refresh import refresh_outdated
from hailfare.plans.monthly import require_complete_facts
from hailfare.storage.warehouse import Warehouse


def run_weather(weather: WeatherInput, warehouse: Warehouse) -> None:
    """Load new documents into both weather tables and refresh the models over the stored trips.

    This runs far more often than trips arrive, so it enriches only the days that have changed.
    """
    load_weather(weather, warehouse)
    require_complete_facts(warehouse)
    refresh_outdated(warehouse)
