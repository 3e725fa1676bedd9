"""Questions that follow a load: do the feeds agree, where are gaps, which runs lost data, are spikes due to heat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.functions.numeric import ratio
from powerpanel.operators.analytics import spike_days
from powerpanel.operators.names import apply_aliases, is_rollup_label
from powerpanel.operators.reports import data_rows


def feed_agreement(history: DataFrame, reported: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Per state, how both feeds' staging rows agree on the dates that both feeds cover.

    Energy differs when it is off by more than ``tolerance`` of the history value.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("report_date", "state", F.lit(name).alias("feed"), "energy_met_mu")

    def value(name: str, column: str):
        return F.max(F.when(F.col("feed") == name, F.col(column)))

    both = side(history, "h").unionByName(side(reported, "r"))
    spans = both.groupBy("feed").agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    overlap = spans.agg(F.max("first").alias("first"), F.min("last").alias("last"), F.count("*").alias("feeds"))
    days = both.join(overlap.filter("feeds = 2"), F.col("report_date").between(F.col("first"), F.col("last"))).groupBy(
        "state", "report_date").agg(value("h", "report_date").isNotNull().alias("in_h"), value("h", "energy_met_mu").alias("h"),
                                    value("r", "report_date").isNotNull().alias("in_r"), value("r", "energy_met_mu").alias("r"))
    compared = F.col("h").isNotNull() & F.col("r").isNotNull()
    limit = F.lit(str(tolerance)).cast("decimal(10,6)") * F.abs("h")
    return days.groupBy("state").agg(
        F.count_if(F.col("in_h") & F.col("in_r")).alias("days_both"),
        F.count_if(~F.col("in_r")).alias("days_history_only"), F.count_if(~F.col("in_h")).alias("days_report_only"),
        F.count_if(compared).alias("days_compared"),
        F.count_if(compared & (F.abs(F.col("r") - F.col("h")) > limit)).alias("days_differing"),
        ratio(F.sum(F.when(compared, F.col("r"))), F.sum(F.when(compared, F.col("h")))).alias("energy_ratio"))


def data_gap_periods(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Each state's runs of days without a fact row ('no_row') or with one but no energy value ('no_value').

    Missing days are read off the distance between neighbouring rows, with a
    mark just outside the calendar on both sides, so no grid of days is built.
    """
    span = fact.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).filter("lo is not null")
    marks = dim_state.select("state_id").join(span, F.lit(True)).select(
        "state_id", F.explode(F.array(F.date_sub("lo", 1), F.date_add("hi", 1))).alias("report_date"))
    by_day = Window.partitionBy("state_id").orderBy("report_date")
    missing = (fact.select("state_id", "report_date").unionByName(marks)
               .withColumn("before", F.lag("report_date").over(by_day)).filter(F.datediff("report_date", "before") > 1)
               .select("state_id", F.lit("no_row").alias("kind"), F.date_add("before", 1).alias("start_date"),
                       F.date_sub("report_date", 1).alias("end_date")))
    empty = (fact.filter("energy_met_mu is null")
             .withColumn("run", F.date_sub("report_date", F.row_number().over(by_day))).groupBy("state_id", "run")
             .agg(F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date"))
             .select("state_id", F.lit("no_value").alias("kind"), "start_date", "end_date"))
    return missing.unionByName(empty).join(dim_state.select("state_id", "state_name"), "state_id").select(
        "state_name", "kind", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("days"))


def spike_heat_link(fact: DataFrame, weather_fact: DataFrame, dim_state: DataFrame, cooling_c: float = 24) -> DataFrame:
    """Per state, how often demand spikes fall on days of ``cooling_c`` degrees or more, and on other days.

    Spikes are only looked for in states with temperatures, as the others have no row. ``weather_fact`` is read twice.
    """
    temps = weather_fact.filter("tmean_c is not null").select("report_date", "state_id", (F.col("tmean_c") >= cooling_c).alias("hot"))
    fact = fact.join(F.broadcast(temps.select("state_id").distinct()), "state_id", "left_semi")
    days = (spike_days(fact).filter("peak_demand_mw is not null").select("report_date", "state_id", "spike")
            .join(temps, ["report_date", "state_id"]).join(dim_state.select("state_id", "state_name"), "state_id"))
    spike = F.coalesce("spike", F.lit(False))
    counts = days.groupBy("state_name").agg(F.count("*").alias("days"), F.count_if("hot").alias("hot_days"),
                                            F.count_if(spike).alias("spike_days"),
                                            F.count_if(spike & F.col("hot")).alias("hot_spike_days"))
    return counts.select("*", ratio(F.col("hot_spike_days"), F.col("hot_days")).alias("spike_rate_hot"),
                         ratio(F.col("spike_days") - F.col("hot_spike_days"), F.col("days") - F.col("hot_days"))
                         .alias("spike_rate_other"))


def load_run_audit(runs: DataFrame, run_files: DataFrame, parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each load run beside what its files held, so that a run that lost data differs from one with nothing to load."""
    handed = run_files.filter("path is not null").select("run_id", "path").distinct()
    landed = parsed.groupBy("path").agg(F.max("reason").alias("reason"), F.lit(True).alias("landed"))
    files = handed.join(landed, "path", "left").groupBy("run_id").agg(
        F.count("*").alias("files_handed"), F.count_if(F.col("landed").isNull()).alias("files_missing"),
        F.count_if(F.col("reason").isNotNull()).alias("files_unreadable"))
    rows = data_rows(parsed).filter(~is_rollup_label(F.col("name"))).withColumnRenamed("name", "state")
    rows = apply_aliases(rows, "state", aliases, "report").select("path", "report_date", "state").distinct()
    held = handed.join(rows, "path").groupBy("run_id").agg(F.count_distinct("report_date", "state").alias("rows_available"))
    counts = ["files_handed", "files_missing", "files_unreadable", "rows_available"]
    audit = runs.dropDuplicates(["run_id"]).join(files, "run_id", "left").join(held, "run_id", "left").fillna(0, counts)
    some = F.col("rows_available") > 0
    verdict = (F.when(F.col("source_status") == "outage", "outage")
               .when(F.col("rows_loaded") > 0, F.when(some, "ok").otherwise("unexplained"))
               .when(some, "lost").when(F.col("files_handed") == 0, "no_file").otherwise("no_rows"))
    return audit.select("feed", "run_id", "run_date", "rows_loaded", *counts, verdict.alias("verdict"))
