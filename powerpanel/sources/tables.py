"""Reading the raw input tables of a panel from one folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the panel jobs, one parquet file per table in an input folder.
RAW_TABLES = ["state_seed", "name_aliases", "nonstate_entities", "history_rows", "report_files",
              "weather_cities", "weather_payloads", "feed_runs"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; columns are pruned and filters pushed at the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
