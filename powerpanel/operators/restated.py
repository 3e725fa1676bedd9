"""Published values that were changed later, by a correction, a re-sent file or a revised report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.operators.history import parse_lines
from powerpanel.operators.names import apply_aliases, is_rollup_label
from powerpanel.operators.reports import data_rows

KEY = ["report_date", "state"]


def history_versions(lines: DataFrame, aliases: DataFrame, nonstate: DataFrame) -> DataFrame:
    """Every dated history line of a state, with its place in the order of publication."""
    rows = parse_lines(lines, aliases).filter("report_date is not null")
    rows = rows.join(nonstate.select(F.col("entity_name").alias("state")).distinct(), "state", "left_anti")
    place = F.struct(F.lit(0).alias("feed"), F.lit(None).cast("timestamp").alias("time"),
                     F.col("source_file").alias("file"), F.col("line_no").cast("long").alias("row"))
    return rows.select(*KEY, "energy_met_mu", place.alias("place"))


def report_versions(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every state row of the parsed reports, with its place. A file that is listed twice counts once, as last landed."""
    rows = data_rows(parsed).filter(~is_rollup_label(F.col("name"))).withColumnRenamed("name", "state")
    rows = apply_aliases(rows, "state", aliases, "report")
    once = rows.groupBy("path", "pos").agg(
        F.max("modificationTime").alias("time"),
        F.max_by(F.struct(*KEY, "energy_met_mu"), "modificationTime").alias("row"))
    place = F.struct(F.lit(1).alias("feed"), "time", F.col("path").alias("file"), F.col("pos").cast("long").alias("row"))
    return once.select("row.*", place.alias("place"))


def restated_values(versions: DataFrame) -> DataFrame:
    """State-days whose energy differs between versions that follow each other, with the first and last value.

    ``versions`` holds report_date, state, energy_met_mu and place, which
    orders the versions of a state-day. Rows with the same place are copies
    and count once. NULL differs from every number, but not from NULL. The
    window and the aggregation share one shuffle by state-day, so a state that
    was re-sent very often is spread over its days.
    """
    order = Window.partitionBy(*KEY).orderBy("place")
    before = F.lag(F.struct("place", "energy_met_mu")).over(order)
    rows = versions.withColumn("before", before)
    copy = F.col("before.place").eqNullSafe(F.col("place"))
    changed = F.col("before").isNotNull() & ~copy & ~F.col("before.energy_met_mu").eqNullSafe(F.col("energy_met_mu"))
    return rows.groupBy(*KEY).agg(
        F.count_if(~copy).alias("versions"), F.count_if(changed).alias("changes"),
        F.min_by("energy_met_mu", "place").alias("first_energy_mu"),
        F.max_by("energy_met_mu", "place").alias("last_energy_mu")).filter("changes > 0")
