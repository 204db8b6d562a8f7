"""Run the monthly pipeline on a dataset directory, writing to temporary storage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.functions.clock import date_of
from hailfare.operators.frames import count_rows_per_df, create_local_df
from hailfare.plans.withdrawal import withdraw_delivery
from hailfare.quality.stored import check_tables
from hailfare.session import FOOTER_COUNT_SETTINGS, changed_settings
from hailfare.sources.dataset import Dataset
from hailfare.storage.scratch import create_scratch_folder
from hailfare.storage.tables import BASE_TABLES, FACT_TAXI_TRIPS, TAXI_DATA
