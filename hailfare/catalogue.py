"""The ready-made queries: the public functions of every package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailfare.analytics import queries as analytics
from hailfare.jobs import queries as jobs
from hailfare.ml import queries as ml
from hailfare.models import queries as models
from hailfare.network import queries as network
from hailfare.plans import queries as plans
from hailfare.quality import queries as quality
from hailfare.streaming import queries as streaming
from hailfare.weather import queries as weather

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Each query by its name. It takes a session and the folder of a ``Dataset``."""
    return {
        name: function
        for module in (
            jobs,
            models,
            plans,
            quality,
            analytics,
            weather,
            network,
            ml,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
