"""The panel pipeline as lazy DataFrames over one folder of raw input tables.

``Panel(spark, folder)`` names every stage: staging from history lines and
report files, the merged staging, the dimensions and the daily facts. Each
attribute is a plan built once per ``Panel`` from the stage before it. Plans are
lazy but for the merged staging, which is written once to shared storage.
Spark can't tell how small the dimensions are before it has built them, so they
are marked for broadcast; otherwise each join with one would shuffle the fact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerpanel.operators import history, reports, warehouse, weather
from powerpanel.session import materialize
from powerpanel.sources.tables import read_table


class Panel:
    def __init__(self, spark: SparkSession, folder: str, loaded_at=None):
        self.spark = spark
        self.folder = folder
        self.loaded_at = loaded_at

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # --- history feed
    @cached_property
    def history_staging(self) -> DataFrame:
        return history.history_staging(self.table("history_rows"), self.table("name_aliases"),
                                       self.table("nonstate_entities"))

    @cached_property
    def history_excluded(self) -> DataFrame:
        return history.history_excluded(self.table("history_rows"), self.table("name_aliases"),
                                        self.table("nonstate_entities"))

    # --- report feed
    @cached_property
    def report_parsed(self) -> DataFrame:
        return reports.parse_files(self.table("report_files"))

    @cached_property
    def report_staging(self) -> DataFrame:
        return reports.state_rows(self.report_parsed, self.table("name_aliases"))

    @cached_property
    def rollup_staging(self) -> DataFrame:
        return reports.rollup_rows(self.report_parsed)

    # --- merged staging and the warehouse
    @cached_property
    def state_staging(self) -> DataFrame:
        """Both feeds merged. Dimensions, facts and calendar all start here, so the raw feeds are read once."""
        merged = history.staging_with_reports(self.table("history_rows"), self.table("name_aliases"),
                                              self.table("nonstate_entities"), self.report_staging)
        return materialize(merged, "state-staging")

    @cached_property
    def dim_state(self) -> DataFrame:
        return F.broadcast(warehouse.build_dim_state(self.table("state_seed")))

    @cached_property
    def dim_date(self) -> DataFrame:
        return F.broadcast(warehouse.build_dim_date(self.state_staging))

    @cached_property
    def fact(self) -> DataFrame:
        """``fact_state_daily`` as a load of the merged staging (names not in the dimension left out)."""
        return warehouse.fact_rows(self.state_staging, self.dim_state, self.loaded_at)

    # --- weather
    @cached_property
    def weather_flat(self) -> DataFrame:
        return weather.flatten(self.table("weather_payloads"), self.table("weather_cities"))

    @cached_property
    def weather_fact(self) -> DataFrame:
        return weather.weather_rows(self.weather_flat, self.table("weather_cities"), self.dim_state,
                                    strict=False, loaded_at=self.loaded_at)
