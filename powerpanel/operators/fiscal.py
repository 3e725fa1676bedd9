"""Fiscal-year peak ratios and the paired test of whether they rose.

Ratios are one grouped aggregation of the fact, and the paired differences are
one row per state. The tests are sums over them and over their ranks; only
these sums reach the functions that turn them into statistics and chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from powerpanel.functions import stats
from powerpanel.functions.calendar import fiscal_label_start
from powerpanel.operators.ordering import global_position
from powerpanel.session import materialize

MIN_DAYS = 350
ALPHA = 0.05
NORMAL_P = 0.05
MU_TO_MW = 1000.0 / 24.0

STUDY_SCHEMA = ("group_key string, n bigint, w double, sw_p double, normal boolean, t_stat double, t_p double, "
                "w_stat double, w_p double, n_nonzero bigint")


def fy_peak_ratio(fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Per state and fiscal year with at least ``min_days`` fact rows: highest peak over average megawatts."""
    calendar = dim_date.select(F.col("date_id").alias("report_date"), "fin_year")
    per = (fact.join(calendar, "report_date")
           .groupBy("state_id", "fin_year")
           .agg(F.count("*").alias("days_reported"), F.max("peak_demand_mw").alias("_peak"),
                F.avg("energy_met_mu").alias("_mean")))
    avg_mw = F.col("_mean").cast("double") * MU_TO_MW
    ratio = F.when(F.col("_peak").isNotNull() & F.col("_mean").isNotNull() & (F.col("_mean") != 0),
                   F.col("_peak").cast("double") / avg_mw)
    names = dim_state.select("state_id", "state_name", "region_code")
    return (per.filter(F.col("days_reported") >= min_days).join(names, "state_id")
            .select("state_name", "fin_year", F.col("days_reported").cast("bigint"), ratio.alias("peak_to_avg_ratio"),
                    "region_code"))


def paired_fy_diffs(ratios: DataFrame) -> DataFrame:
    """Each state's ratios of the two latest fiscal years present, and recent minus prior.

    The latest two years are ranked over the distinct years (a handful of
    rows) and joined back by year, so each state's pair is a grouped
    aggregate.
    """
    years = ratios.select("fin_year").distinct().withColumn("_start", fiscal_label_start(F.col("fin_year")))
    latest = years.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("_start").desc())))
    latest = latest.filter(F.col("_rank") <= 2)
    two = F.broadcast(latest.select("fin_year", "_rank"))
    ranked = ratios.join(two, "fin_year")
    per = ranked.groupBy("state_name").agg(
        F.max(F.when(F.col("_rank") == 2, F.col("fin_year"))).alias("prior_year"),
        F.max(F.when(F.col("_rank") == 1, F.col("fin_year"))).alias("recent_year"),
        F.max(F.when(F.col("_rank") == 2, F.col("peak_to_avg_ratio"))).alias("prior"),
        F.max(F.when(F.col("_rank") == 1, F.col("peak_to_avg_ratio"))).alias("recent"),
        F.max("region_code").alias("region_code"))
    both = per.filter(F.col("prior").isNotNull() & F.col("recent").isNotNull())
    return both.select("state_name", "prior_year", "recent_year", "prior", "recent",
                       (F.col("recent") - F.col("prior")).alias("diff"), "region_code")


@pandas_udf(DoubleType())
def normal_quantile(p: pd.Series) -> pd.Series:
    return p.map(stats.norm_ppf)


def qq_points(diffs: DataFrame) -> DataFrame:
    """Sorted differences against normal quantiles of i / (n + 1), with the line mean + s * quantile (s with divisor n)."""
    diffs = materialize(diffs.select("diff"), "paired-differences")
    whole = diffs.agg(F.count("*").alias("n"), F.avg("diff").alias("mean"), F.stddev_pop("diff").alias("sd")).filter("n >= 2")
    placed = global_position(diffs, "diff", "i").join(F.broadcast(whole))  # one row
    placed = placed.withColumn("theoretical", normal_quantile(F.col("i") / (F.col("n") + 1)))
    return placed.select(F.col("i").cast("int"), F.col("diff").alias("sample"), "theoretical",
                         (F.col("mean") + F.col("sd") * F.col("theoretical")).alias("line")).orderBy("i")


def _tests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Statistics and chances from the sums of each group, one row each."""
    for batch in batches:
        rows = []
        for g in batch.itertuples():
            w, sw_p = stats.shapiro_wilk(g.n, g.spread, g.outer, g.inner, g.quantiles, g.fit)
            t_stat, t_p = stats.paired_t(g.n, g.mean, g.deviation)
            rows.append((g.group_key, g.n, w, sw_p, None if sw_p is None else sw_p > NORMAL_P, t_stat, t_p,
                         g.w_stat if g.n_nonzero else None, stats.signed_rank_p(g.n_nonzero, g.w_stat, g.ties), g.n_nonzero))
        yield pd.DataFrame(rows, columns=["group_key", "n", "w", "sw_p", "normal", "t_stat", "t_p", "w_stat", "w_p", "n_nonzero"])


def paired_study(diffs: DataFrame, group_col: str | None = None) -> DataFrame:
    """Normality, t and signed-rank results per group of differences (all states when ``group_col`` is None).

    Places in the order of values and of sizes are found in parallel ranges, and all else is sums, so no task needs a
    whole group. Only the sums of each group reach Python.
    """
    key = F.col(group_col) if group_col else F.lit("ALL")
    diffs = materialize(diffs.select(F.coalesce(key.cast("string"), F.lit("")).alias("group_key"), "diff"), "paired-differences")
    sizes = diffs.groupBy("group_key").agg(F.count("*").alias("n"))
    placed = global_position(diffs, "diff", "i", within=("group_key",)).join(sizes, "group_key")
    placed = placed.withColumn("m", normal_quantile((F.col("i") - 0.375) / (F.col("n") + 0.25)))
    second = F.sum(F.when(F.col("i") == F.col("n") - 1, F.col("diff"))) - F.sum(F.when(F.col("i") == 2, F.col("diff")))
    sums = placed.groupBy("group_key").agg(
        F.count("*").alias("n"), F.avg("diff").alias("mean"), F.coalesce(F.stddev_samp("diff"), F.lit(0.0)).alias("deviation"),
        (F.coalesce(F.var_pop("diff"), F.lit(0.0)) * F.count("*")).alias("spread"), (F.max("diff") - F.min("diff")).alias("outer"),
        F.coalesce(second, F.lit(0.0)).alias("inner"), F.sum(F.col("m") * F.col("m")).alias("quantiles"),
        F.sum(F.col("m") * F.col("diff")).alias("fit"))

    sized = diffs.filter("diff != 0").withColumn("size", F.abs("diff"))
    alike = global_position(sized, "size", "i", within=("group_key",)).groupBy("group_key", "size").agg(
        F.avg("i").alias("rank"), F.count("*").alias("t"), F.count_if(F.col("diff") > 0).alias("up"))
    t = F.col("t")
    ranks = alike.groupBy("group_key").agg(F.sum("t").alias("n_nonzero"), F.sum(F.col("rank") * F.col("up")).alias("w_stat"),
                                           F.sum(t * t * t - t).alias("ties"))
    return sums.join(ranks, "group_key", "left").fillna(0, ["n_nonzero", "w_stat", "ties"]).mapInPandas(_tests, STUDY_SCHEMA)


def _one_row(study: DataFrame, empty_n: DataFrame) -> DataFrame:
    """The study row of all states, or a row of NULLs with n = 0 when there are no pairs."""
    return empty_n.join(study, "group_key", "left")


def _all_key(diffs: DataFrame) -> DataFrame:
    return diffs.sparkSession.range(1).select(F.lit("ALL").alias("group_key"))


def shapiro_normality(diffs: DataFrame) -> DataFrame:
    s = _one_row(paired_study(diffs), _all_key(diffs))
    return s.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "w",
                    F.col("sw_p").alias("p_value"), "normal")


def paired_t_test(diffs: DataFrame) -> DataFrame:
    s = _one_row(paired_study(diffs), _all_key(diffs))
    return s.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "t_stat",
                    F.col("t_p").alias("p_value"))


def wilcoxon_test(diffs: DataFrame) -> DataFrame:
    s = _one_row(paired_study(diffs), _all_key(diffs))
    return s.select(F.coalesce(F.col("n_nonzero"), F.lit(0)).cast("bigint").alias("n"), "w_stat",
                    F.col("w_p").alias("p_value"))


def _decision(study: DataFrame, alpha: float) -> DataFrame:
    normal = F.coalesce(F.col("normal"), F.lit(False))
    statistic = F.when(normal, F.col("t_stat")).otherwise(F.col("w_stat"))
    p_value = F.when(normal, F.col("t_p")).otherwise(F.col("w_p"))
    return study.select("*", F.when(normal, "paired_t").otherwise("wilcoxon").alias("test_name"),
                        statistic.alias("statistic"), p_value.alias("p_value"),
                        F.when(p_value.isNotNull(), p_value < alpha).alias("reject"))


def paired_test_decision(diffs: DataFrame, alpha: float = ALPHA) -> DataFrame:
    s = _decision(_one_row(paired_study(diffs), _all_key(diffs)), alpha)
    return s.select("test_name", "statistic", "p_value", "reject")


def fy_ratio_shift_test(diffs: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """The paired study per region: its pairs, normality, the chosen test and the decision."""
    s = _decision(paired_study(diffs, "region_code"), alpha)
    return s.select(F.col("group_key").alias("region_code"), F.col("n").alias("n_pairs"), "normal", "test_name",
                    "statistic", "p_value", "reject").orderBy("region_code")


__all__ = ["fy_peak_ratio", "paired_fy_diffs", "qq_points", "shapiro_normality", "paired_t_test", "wilcoxon_test",
           "paired_test_decision", "fy_ratio_shift_test", "paired_study"]
