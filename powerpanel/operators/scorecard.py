"""One row of headline figures for each state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.functions.numeric import rounded_percent
from powerpanel.operators import analytics, quality
from powerpanel.operators.ordering import global_position


def energy_ranks(fact: DataFrame) -> DataFrame:
    """Every state's energy, its share of the total and its rank; equal totals share a rank, an unknown one leads."""
    totals = fact.groupBy("state_id").agg(F.sum("energy_met_mu").alias("total"))
    totals = totals.withColumn("_order", F.coalesce(-F.col("total").cast("double"), F.lit(float("-inf"))))
    placed = global_position(totals, "_order", "_place")
    rank = F.min("_place").over(Window.partitionBy("_order")).cast("int")
    grand = totals.agg(F.sum("total").alias("_grand"))
    return placed.withColumn("energy_rank", rank).join(F.broadcast(grand)).select(
        "state_id", F.col("total").cast("double").alias("total_energy_met_mu"),
        rounded_percent(F.col("total"), F.col("_grand")).alias("pct_share_national"), "energy_rank")


def state_scorecard(fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame, cooling: DataFrame) -> DataFrame:
    """Each state's energy, share, growth, load factor, shortage record, heat response and missing days.

    ``cooling`` holds the heat response by state_name (slope, r2). A figure
    that cannot be told for a state is NULL.
    """
    factors = analytics.hotspot_persistence(analytics.shortage_hotspots(fact, dim_state), analytics.load_factor(fact, dim_state))
    out = dim_state.select("state_id", "state_name", "region_code").join(energy_ranks(fact), "state_id", "left")
    for part in (analytics.growth_leaders(fact, dim_state, dim_date).select("state_name", "avg_yoy_growth_pct"), factors,
                 cooling.select("state_name", F.col("slope").alias("cooling_slope"), F.col("r2").alias("cooling_r2")),
                 quality.coverage_audit(fact, dim_state).select("state_name", "pct_missing")):
        out = out.join(part, "state_name", "left")
    return out.select("state_name", "region_code", "total_energy_met_mu", "pct_share_national", "energy_rank",
                      "avg_yoy_growth_pct", "load_factor", "flagged_quarters", "cooling_slope", "cooling_r2", "pct_missing")
