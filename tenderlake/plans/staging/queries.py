"""Entry points for loading downloads from the export at `data_dir` into warehouse staging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.calendar import DEFAULT_RUN_TIME, open_period, periods_between
from tenderlake.operators.joins import merge_summaries
from tenderlake.sources.csv_drops import read_records, with_target
from tenderlake.sources.schemas import SOURCES
from tenderlake.sources.scratch import create_local_df
from tenderlake.sources.warehouse import Export, Warehouse

FIRST_PUBLISHED_PERIOD = "202301"
