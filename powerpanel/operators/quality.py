"""Data-quality checks and validated views over the star schema.

Checks return violation tables; a load job decides whether to raise. Every
per-day or per-state count is a grouped aggregation over the fact with the
small dimensions broadcast, so no check needs a cross join of states and days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerpanel.functions.numeric import round_half_up
from powerpanel.schemas import MEASURES

MIN_REPORTING = 30


def _violations(table: str, counted: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per check: how many rows of ``table`` break it. ``counted`` has groups of alike rows with their number ``n``.

    All checks are sums of one aggregation, so the table is read once.
    """
    sums = counted.agg(*[F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0)).alias(name) for name, broken in checks.items()])
    return sums.select(F.inline(F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                                                   F.col(name).alias("violations")) for name in checks])))


def _dimension_violations(table: str, dim: DataFrame, unique: dict[str, str]) -> DataFrame:
    """NULL and repeated values of the columns ``unique``, by the names that the checks call them."""
    values = dim.select(F.inline(F.array(*[F.struct(F.lit(name).alias("column"), F.col(c).cast("string").alias("value"))
                                           for c, name in unique.items()])))
    checks = {}
    for name in unique.values():
        own, empty = F.col("column") == name, F.col("value").isNull()
        checks |= {f"null_{name}": own & empty, f"duplicate_{name}": own & ~empty & (F.col("n") > 1)}
    return _violations(table, values.groupBy("column", "value").agg(F.count("*").alias("n")), checks)


def _fact_violations(table: str, fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Key, required-column and foreign-key violations. Rows are counted by key before the keys are looked up."""
    rows = fact.groupBy("report_date", "state_id").agg(F.count("*").alias("n"), F.count_if(F.col("loaded_at").isNull()).alias("unstamped"))
    dates = dim_date.select(F.col("date_id").alias("report_date")).distinct().withColumn("known_date", F.lit(True))
    states = dim_state.select("state_id").distinct().withColumn("known_state", F.lit(True))
    rows = rows.join(dates, "report_date", "left").join(states, "state_id", "left")
    # Rows without a load time are a second group of the same key, so that all checks sum up ``n``.
    rows = rows.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("stamps")).withColumn(
        "n", F.when(F.col("stamps"), F.col("unstamped")).otherwise(F.col("n")))
    has_date, has_state, keys = F.col("report_date").isNotNull(), F.col("state_id").isNotNull(), ~F.col("stamps")
    return _violations(table, rows, {
        "null_key": keys & ~(has_date & has_state), "duplicate_key": keys & has_date & has_state & (F.col("n") > 1),
        "orphan_date": keys & has_date & F.col("known_date").isNull(),
        "orphan_state": keys & has_state & F.col("known_state").isNull(), "null_loaded_at": F.col("stamps")})


def constraint_violations(dim_state: DataFrame, dim_date: DataFrame, fact: DataFrame,
                          weather_fact: DataFrame) -> DataFrame:
    """Key, uniqueness, required-column and foreign-key violations of the four warehouse tables (16 rows)."""
    return reduce(DataFrame.unionByName, [
        _dimension_violations("dim_state", dim_state, {"state_id": "key", "state_name": "name"}),
        _dimension_violations("dim_date", dim_date, {"date_id": "key"}),
        _fact_violations("fact_state_daily", fact, dim_state, dim_date),
        _fact_violations("fact_weather_daily", weather_fact, dim_state, dim_date)])


def load_summary(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Fact rows and date range per region, plus a total row (region NULL) that is present even when empty."""
    joined = fact.join(dim_state.select("state_id", "region_code"), "state_id")
    per_region = joined.groupBy("region_code").agg(F.count("*").alias("rows"), F.min("report_date").alias("min_date"),
                                                   F.max("report_date").alias("max_date"))
    total = fact.agg(F.count("*").alias("rows"), F.min("report_date").alias("min_date"),
                     F.max("report_date").alias("max_date")).select(F.lit(None).cast("string").alias("region_code"),
                                                                    "rows", "min_date", "max_date")
    return per_region.unionByName(total)


def coverage_audit(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Missing fact rows per dimension state against the fact's common first-to-last calendar.

    Days are counted per state and compared with one global span, so the
    states × days grid is never materialized.
    """
    span = fact.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).filter(F.col("lo").isNotNull())
    expected = span.select((F.datediff("hi", "lo") + 1).cast("bigint").alias("expected_days"))
    actual = fact.groupBy("state_id").agg(F.count("*").alias("actual_days"))
    per_state = (dim_state.select("state_id", "state_name").join(actual, "state_id", "left")
                 .join(F.broadcast(expected), how="inner"))
    missing = F.col("expected_days") - F.coalesce(F.col("actual_days"), F.lit(0))
    pct = round_half_up(F.lit(100).cast("decimal(38,6)") * missing / F.col("expected_days"), 2)
    return per_state.select("state_name", "expected_days", F.coalesce(F.col("actual_days"), F.lit(0))
                            .cast("bigint").alias("actual_days"), missing.cast("bigint").alias("missing_days"),
                            pct.alias("pct_missing"))


def daily_reporting(fact: DataFrame) -> DataFrame:
    """Per fact day: states with a non-NULL energy value and their sum (exact decimal)."""
    return fact.groupBy("report_date").agg(F.count("energy_met_mu").alias("states_reporting"),
                                           F.sum("energy_met_mu").alias("_energy"))


def national_daily(fact: DataFrame, min_reporting: int = MIN_REPORTING) -> DataFrame:
    """National daily energy, withheld (NULL) on days with fewer than ``min_reporting`` reporting states."""
    daily = daily_reporting(fact)
    gated = F.when(F.col("states_reporting") >= min_reporting, F.col("_energy"))
    return daily.select("report_date", gated.cast("double").alias("national_energy_met_mu"),
                        F.col("states_reporting").cast("bigint"))


def complete_days(fact: DataFrame, min_reporting: int = MIN_REPORTING) -> DataFrame:
    """``(report_date, is_complete_day)`` counted over all states; one row per fact day, so joins broadcast it."""
    return F.broadcast(daily_reporting(fact).select("report_date", "states_reporting",
                                                    (F.col("states_reporting") >= min_reporting).alias("is_complete_day")))


def reporting_distribution(national: DataFrame) -> DataFrame:
    """Days per number of reporting states and their share of all days."""
    counts = national.groupBy("states_reporting").agg(F.count("*").alias("days"))
    total = national.agg(F.count("*").alias("_all"))
    return (counts.join(F.broadcast(total), how="inner")
            .select("states_reporting", "days", (F.col("days") / F.col("_all")).alias("share")))


def dashboard_daily(fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame, weather_fact: DataFrame,
                    min_reporting: int = MIN_REPORTING) -> DataFrame:
    """The wide state-day table: names, region, measures, temperature, calendar fields and day completeness.

    The completeness count is a per-day aggregate joined back (a small table
    keyed by day), so it is counted over all states before any caller filter.
    """
    days = complete_days(fact, min_reporting).withColumnRenamed("states_reporting", "states_reporting_energy")
    temps = weather_fact.select("report_date", "state_id", "tmean_c")
    out = (fact.join(dim_state.select("state_id", "state_name", "region_code"), "state_id")
           .join(dim_date.select(F.col("date_id").alias("report_date"), "is_weekend", "season",
                                                    "fin_year"), "report_date", "left")
           .join(temps, ["report_date", "state_id"], "left")
           .join(days, "report_date", "left"))
    return out.select("report_date", "state_name", "region_code", *MEASURES, "tmean_c", "is_weekend", "season",
                      "fin_year", "states_reporting_energy", "is_complete_day")


__all__ = ["constraint_violations", "load_summary", "coverage_audit", "national_daily", "complete_days",
           "reporting_distribution", "dashboard_daily", "daily_reporting"]
