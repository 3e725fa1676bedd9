"""Analytical queries over the daily state fact: trends, rankings, peaks, hotspots, growth, load factor.

All of them aggregate first and window second. Per-state windows partition by
state, so each task holds one state's days; windows without a partition
(month order for the national trend) only ever see aggregated rows, one per
month. Sums and means stay in exact decimal arithmetic and are rounded half
away from zero before being handed out as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.functions.calendar import fiscal_label_start
from powerpanel.functions.numeric import ratio, round_half_up, rounded_percent
from powerpanel.operators.quality import complete_days

HOTSPOT_PCT = 15
SIGMA = 2
MIN_DAYS = 350
PEAK_FRAME = 30
SPIKE_FRAME = 90


def _hundred():
    return F.lit(100).cast("decimal(5,0)")


def _names(dim_state: DataFrame) -> DataFrame:
    return dim_state.select("state_id", "state_name", "region_code")


def _calendar(dim_date: DataFrame, *cols: str) -> DataFrame:
    return dim_date.select(F.col("date_id").alias("report_date"), *cols)


def _with_state(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    return fact.join(_names(dim_state), "state_id")


def _dbl(col) -> F.Column:
    return col.cast("double")


def national_trend(fact: DataFrame, min_reporting: int | None = None) -> DataFrame:
    """Monthly national energy against the value 12 month rows earlier, with growth in percent."""
    if min_reporting is not None:
        ok = complete_days(fact, min_reporting).filter("is_complete_day").select("report_date")
        fact = fact.join(ok, "report_date", "left_semi")
    monthly = (fact.groupBy(F.trunc("report_date", "month").alias("month"))
               .agg(F.sum("energy_met_mu").alias("value")))
    prior = F.lag("value", 12).over(Window.orderBy("month"))
    growth = rounded_percent(F.col("value") - F.col("prior"), F.col("prior"))
    return (monthly.withColumn("prior", prior)
            .select("month", _dbl(F.col("value")).alias("national_energy_met_mu"),
                    _dbl(F.col("prior")).alias("prior_year_mu"), growth.alias("yoy_growth_pct"))
            .orderBy("month"))


def state_ranking(fact: DataFrame, dim_state: DataFrame, top: int = 10) -> DataFrame:
    """Top states by energy, with share of the all-state total taken before the cut.

    The top rows come from a distributed top-k (``orderBy().limit()``); their
    rank is then computed over those rows only, which is exact because every
    state with a larger total is itself among them.
    """
    totals = fact.groupBy("state_id").agg(F.sum("energy_met_mu").alias("total"))
    grand = totals.agg(F.sum("total").alias("_grand"))
    order = [F.col("total").desc_nulls_first(), F.col("state_name").asc()]
    best = _with_state(totals, dim_state).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.rank().over(Window.orderBy(F.col("total").desc_nulls_first())))
    share = rounded_percent(F.col("total"), F.col("_grand"))
    return (ranked.withColumn("_one", F.lit(1)).join(grand.withColumn("_one", F.lit(1)), "_one")
            .select(F.col("rank").cast("int"), "state_name", _dbl(F.col("total")).alias("total_energy_met_mu"),
                    share.alias("pct_share_national"))
            .orderBy("rank", "state_name"))


def rolling_peaks(fact: DataFrame, dim_state: DataFrame, frame: int = PEAK_FRAME) -> DataFrame:
    """Per fact row, the largest peak demand over the state's last ``frame`` rows, current included."""
    w = Window.partitionBy("state_id").orderBy("report_date").rowsBetween(-(frame - 1), 0)
    rolled = fact.select("state_id", "report_date", "peak_demand_mw",
                         F.max("peak_demand_mw").over(w).alias("_roll"))
    return _with_state(rolled, dim_state).select("state_name", "report_date",
                                                 _dbl(F.col("peak_demand_mw")).alias("peak_demand_mw"),
                                                 _dbl(F.col("_roll")).alias("rolling_30d_max_mw"))


def shortage_hotspots(fact: DataFrame, dim_state: DataFrame, hotspot_pct: float = HOTSPOT_PCT) -> DataFrame:
    """State quarters where days with energy shortage are at least ``hotspot_pct`` percent of reported days."""
    per_q = (fact.groupBy("state_id", F.trunc("report_date", "quarter").alias("quarter"))
             .agg(F.count("*").alias("days_in_quarter"),
                  F.count_if(F.col("energy_shortage_mu") > 0).alias("shortage_days")))
    pct = _hundred() * F.col("shortage_days").cast("decimal(20,0)") / F.col("days_in_quarter")
    threshold = F.lit(str(hotspot_pct)).cast("decimal(12,6)")
    flagged = per_q.filter(_hundred() * F.col("shortage_days") >= threshold * F.col("days_in_quarter"))
    return (_with_state(flagged, dim_state)
            .select("state_name", "quarter", F.col("days_in_quarter").cast("bigint"),
                    F.col("shortage_days").cast("bigint"), round_half_up(pct, 1).alias("pct_days_with_shortage"))
            .orderBy(F.col("pct_days_with_shortage").desc(), "state_name", "quarter"))


def weekend_effect(fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per region, mean state-day peak on weekdays and on weekends and the weekend change in percent.

    One conditional aggregation replaces a self-join of two grouped halves;
    a region lacking rows in either half is dropped.
    """
    rows = _with_state(fact, dim_state).join(_calendar(dim_date, "is_weekend"), "report_date")
    weekend = F.col("is_weekend")
    agg = rows.groupBy("region_code").agg(
        F.avg(F.when(~weekend, F.col("peak_demand_mw"))).alias("wd"),
        F.avg(F.when(weekend, F.col("peak_demand_mw"))).alias("we"),
        F.count_if(~weekend).alias("_n_wd"), F.count_if(weekend).alias("_n_we"))
    pct = round_half_up(ratio(_hundred() * (F.col("we") - F.col("wd")), F.col("wd")), 2)
    return (agg.filter((F.col("_n_wd") > 0) & (F.col("_n_we") > 0))
            .select("region_code", round_half_up(F.col("wd"), 1).alias("avg_weekday_demand_mw"),
                    round_half_up(F.col("we"), 1).alias("avg_weekend_demand_mw"), pct.alias("pct_difference"))
            .orderBy(F.col("pct_difference").asc_nulls_last(), "region_code"))


def seasonal_profile(fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per state, mean peak demand by season and the summer-to-winter ratio of the unrounded means."""
    rows = fact.join(_calendar(dim_date, "season"), "report_date")
    means = rows.groupBy("state_id").agg(*[
        F.avg(F.when(F.col("season") == s, F.col("peak_demand_mw"))).alias(s) for s in ["Summer", "Monsoon", "Winter"]])
    rat = round_half_up(ratio(F.col("Summer"), F.col("Winter")), 2)
    return (_with_state(means, dim_state)
            .select("state_name", round_half_up(F.col("Summer"), 1).alias("avg_summer_mw"),
                    round_half_up(F.col("Monsoon"), 1).alias("avg_monsoon_mw"),
                    round_half_up(F.col("Winter"), 1).alias("avg_winter_mw"), rat.alias("summer_to_winter_ratio"))
            .orderBy(F.col("summer_to_winter_ratio").desc_nulls_last(), "state_name"))


def spike_days(fact: DataFrame, sigma: float = SIGMA, frame: int = SPIKE_FRAME) -> DataFrame:
    """Each fact row's peak beside the mean and sample deviation of the state's previous ``frame`` rows.

    It is a ``spike`` if it exceeds the mean by more than ``sigma`` deviations, and NULL if that can't be told.

    Count, sum and sum of squares of a frame are differences of running totals, which are exact decimals. So a row costs
    the same for any ``frame``.
    """
    by_day = Window.partitionBy("state_id").orderBy("report_date")
    peak = F.col("peak_demand_mw")
    running = fact.select("state_id", "report_date", "peak_demand_mw", *[
        F.coalesce(total.over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)).alias(name)
        for name, total in {"_n": F.count(peak), "_sum": F.sum(peak), "_squares": F.sum((peak * peak).cast("decimal(28,6)"))}.items()])
    n, total, squares = [F.lag(c, 1, 0).over(by_day) - F.lag(c, frame + 1, 0).over(by_day) for c in ("_n", "_sum", "_squares")]
    frames = running.select("state_id", "report_date", "peak_demand_mw", n.alias("_n"), total.cast("decimal(28,3)").alias("_sum"),
                            squares.cast("decimal(38,6)").alias("_squares"))
    count = F.col("_n").cast("decimal(10,0)")
    mean = F.when(F.col("_n") > 0, F.col("_sum") / count).cast("decimal(22,7)")
    # n times the sum of squares less the squared sum has no rounding, so close values lose no digits.
    spread = (count * F.col("_squares")).cast("decimal(38,6)") - (F.col("_sum") * F.col("_sum")).cast("decimal(38,6)")
    deviation = F.when(F.col("_n") > 1, F.sqrt(spread.cast("double") / (F.col("_n") * (F.col("_n") - 1))))
    rows = frames.select("state_id", "report_date", "peak_demand_mw", mean.alias("_mean"), deviation.alias("_sd"))
    return rows.withColumn("spike", F.col("peak_demand_mw").cast("double")
                           > F.col("_mean").cast("double") + F.lit(float(sigma)) * F.col("_sd"))


def demand_spikes(fact: DataFrame, dim_state: DataFrame, sigma: float = SIGMA, frame: int = SPIKE_FRAME) -> DataFrame:
    """Days whose peak exceeds the mean plus ``sigma`` sample deviations of the state's previous ``frame`` rows."""
    return (_with_state(spike_days(fact, sigma, frame).filter("spike"), dim_state)
            .select("state_name", "report_date", _dbl(F.col("peak_demand_mw")).alias("peak_demand_mw"),
                    round_half_up(F.col("_mean"), 1).alias("trailing_90d_mean_mw"),
                    F.round(F.col("_sd"), 1).alias("trailing_90d_stddev_mw"), F.lit(True).alias("is_outlier"))
            .orderBy("state_name", "report_date"))


def fiscal_year_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per state and fiscal year: energy total and fact rows (NULL measures included)."""
    rows = fact.join(_calendar(dim_date, "fin_year"), "report_date")
    return rows.groupBy("state_id", "fin_year").agg(F.sum("energy_met_mu").alias("total"),
                                                    F.count("*").alias("days"))


def growth_leaders(fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Mean year-on-year growth of fiscal-year energy over adjacent qualifying years, per state."""
    years = (fiscal_year_totals(fact, dim_date).filter(F.col("days") >= min_days)
             .withColumn("_start", fiscal_label_start(F.col("fin_year"))))
    w = Window.partitionBy("state_id").orderBy("_start")
    paired = (years.withColumn("_prev", F.lag("total").over(w)).withColumn("_prev_start", F.lag("_start").over(w))
              .filter(F.col("_prev_start") == F.col("_start") - 1))
    growth = ratio(_hundred() * (F.col("total") - F.col("_prev")), F.col("_prev"))
    per_state = paired.groupBy("state_id").agg(F.count("*").alias("fy_pairs_used"), F.avg(growth).alias("_avg"))
    return (_with_state(per_state, dim_state)
            .select("state_name", F.col("fy_pairs_used").cast("bigint"),
                    round_half_up(F.col("_avg"), 2).alias("avg_yoy_growth_pct"))
            .orderBy(F.col("avg_yoy_growth_pct").desc_nulls_first(), "state_name"))


def load_factor(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Per state, mean demand (energy × 1000 / 24) over mean peak met; each mean skips its own NULLs."""
    means = fact.groupBy("state_id").agg(F.avg("peak_met_mw").alias("_peak"), F.avg("energy_met_mu").alias("_energy"))
    demand = F.col("_energy") * F.lit(1000) / F.lit(24)
    return (_with_state(means, dim_state)
            .select("state_name", round_half_up(F.col("_peak"), 1).alias("avg_peak_met_mw"),
                    round_half_up(demand, 1).alias("avg_demand_mw"),
                    round_half_up(ratio(demand, F.col("_peak")), 3).alias("load_factor"))
            .orderBy(F.col("load_factor").asc_nulls_last(), "state_name"))


def hotspot_persistence(hotspots: DataFrame, factors: DataFrame) -> DataFrame:
    """Flagged shortage quarters per state beside the state's load factor."""
    flagged = hotspots.groupBy("state_name").agg(F.count("*").alias("flagged_quarters"))
    return (factors.select("state_name", "load_factor").join(flagged, "state_name", "left")
            .select("state_name", F.coalesce(F.col("flagged_quarters"), F.lit(0)).cast("bigint")
                    .alias("flagged_quarters"), "load_factor")
            .orderBy(F.col("flagged_quarters").desc(), F.col("load_factor").asc_nulls_last(), "state_name"))
