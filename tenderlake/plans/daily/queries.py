"""Entry point for the daily pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.calendar import DEFAULT_RUN_TIME, to_local_date, open_period
from tenderlake.plans.awards.features import ID_COLUMNS
from tenderlake.sources.warehouse import Export, Warehouse
