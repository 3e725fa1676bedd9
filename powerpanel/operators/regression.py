"""Per-state least-squares response of daily energy to temperature on hot days.

The estimates and their sums of squares are built-in ``regr_*`` aggregates,
computed in one grouped pass with map-side partial aggregation. Only the
Student t and F tail probabilities, which Spark has no function for, run in
a vectorised pandas UDF over the one-row-per-state result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from powerpanel.functions import stats

COOLING_C = 24.0


@pandas_udf(DoubleType())
def t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) or b <= 0 else min(1.0, 2.0 * stats.t_sf(abs(a), b))
                      for a, b in zip(t, df)], dtype="float64")


@pandas_udf(DoubleType())
def f_upper(f: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) or b <= 0 else stats.f_sf(a, 1.0, b)
                      for a, b in zip(f, df)], dtype="float64")


def cooling_regression(pairs: DataFrame, cooling_c: float = COOLING_C) -> DataFrame:
    """OLS of energy on mean temperature per state over days at or above ``cooling_c``.

    ``pairs`` holds ``state_name, energy_met_mu, tmean_c``. States with fewer
    than three rows or constant temperature keep ``n`` with NULL statistics.
    """
    y, x = F.col("energy_met_mu").cast("double"), F.col("tmean_c").cast("double")
    hot = pairs.filter(F.col("energy_met_mu").isNotNull() & F.col("tmean_c").isNotNull() & (x >= cooling_c))
    per = hot.groupBy("state_name").agg(
        F.count("*").alias("n"), F.regr_slope(y, x).alias("_b"), F.regr_intercept(y, x).alias("_a"),
        F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"), F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_mx"))
    ok = (F.col("n") >= 3) & (F.col("_sxx") > 0)
    df = (F.col("n") - 2).cast("double")
    sse = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    s2 = sse / df
    se_b = F.sqrt(s2 / F.col("_sxx"))
    se_a = F.sqrt(s2 * (F.lit(1.0) / F.col("n") + F.col("_mx") * F.col("_mx") / F.col("_sxx")))
    t_b = F.when(se_b > 0, F.col("_b") / se_b)
    t_a = F.when(se_a > 0, F.col("_a") / se_a)
    r2 = F.when(F.col("_syy") > 0, F.lit(1.0) - sse / F.col("_syy"))
    stats_cols = per.select(
        "state_name", F.col("n").cast("bigint"), F.when(ok, F.col("_b")).alias("slope"),
        F.when(ok, F.col("_a")).alias("intercept"), F.when(ok, r2).alias("r2"), F.when(ok, se_b).alias("se_slope"),
        F.when(ok, se_a).alias("se_intercept"), F.when(ok, t_b).alias("t_slope"), F.when(ok, t_a).alias("t_intercept"),
        F.when(ok, df).alias("_df"))
    return stats_cols.select(
        "state_name", "n", "slope", "intercept", "r2", "se_slope", "se_intercept", "t_slope", "t_intercept",
        t_two_sided(F.col("t_slope"), F.col("_df")).alias("p_slope"),
        t_two_sided(F.col("t_intercept"), F.col("_df")).alias("p_intercept"),
        (F.col("t_slope") * F.col("t_slope")).alias("f_stat"),
        f_upper(F.col("t_slope") * F.col("t_slope"), F.col("_df")).alias("p_f"))
