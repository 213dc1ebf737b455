"""Validation and ingestion of the shop's CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from holdfast.presets import SHOP
from holdfast.queries import table
from holdfast.runtime import scratch_folder
