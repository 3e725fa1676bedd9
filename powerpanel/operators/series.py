"""Daily energy series: build, gap-fill, decompose, fit trends, forecast and score.

A series is ``(series_key, day, value)`` on a gap-free calendar. Building and
gap-filling are aggregations and windows partitioned by series; one series
is one calendar of days, so a window task holds days, never raw rows.
Decomposition and forecasting need a whole ordered series at once and run
as ``applyInPandas`` over series groups, each of them one numpy array of at
most a few thousand days, spread across tasks by the series key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.functions import stats
from powerpanel.operators.quality import complete_days

ALL_STATES = "ALL"
FILL_LIMIT = 3
HORIZON = 30
MAPE_FLOOR = 1000.0
DAYS_PER_YEAR = 365.25

STL_SCHEMA = ("series_key string, day date, observed double, trend double, seasonal double, resid double, "
              "status string")
FORECAST_SCHEMA = "series_key string, day date, predicted double"


def _calendar(spans: DataFrame) -> DataFrame:
    """``(series_key, day)`` for every day from each key's ``_first`` to ``_last``."""
    return spans.select("series_key", F.explode(F.sequence("_first", "_last")).alias("day"))


def national_regional_series(fact: DataFrame, dim_state: DataFrame, min_reporting: int | None = None) -> DataFrame:
    """'ALL' and one series per region code, each on the whole fact's first-to-last calendar, ungated.

    States are summed per region and day first (map-side partial sums), and
    the national series is the sum of the regional sums, so the fact is
    aggregated once. The keys and the fact's bounds meet in a one-row
    aggregate over their union, so the calendar needs no join.
    """
    regions = dim_state.select("state_id", "region_code")
    per_region = (fact.join(regions, "state_id")
                  .groupBy("region_code", "report_date").agg(F.sum("energy_met_mu").alias("_v")))
    national = per_region.groupBy("report_date").agg(F.sum("_v").alias("_v"))
    values = (per_region.select(F.col("region_code").alias("series_key"), "report_date", "_v")
              .unionByName(national.select(F.lit(ALL_STATES).alias("series_key"), "report_date", "_v")))
    keys = dim_state.select(F.col("region_code").alias("series_key")).distinct()
    bounds = fact.select(F.lit(None).cast("string").alias("series_key"), "report_date")
    both = keys.select("series_key", F.lit(None).cast("date").alias("report_date")).unionByName(bounds)
    spans = both.agg(F.min("report_date").alias("_first"), F.max("report_date").alias("_last"),
                     F.collect_set("series_key").alias("_keys"))
    spans = spans.select(F.explode(F.array_union(F.array(F.lit(ALL_STATES)), F.col("_keys"))).alias("series_key"),
                         "_first", "_last")
    series = _calendar(spans).join(values.withColumnRenamed("report_date", "day"), ["series_key", "day"], "left")
    value = F.col("_v").cast("double")
    if min_reporting is not None:
        gate = complete_days(fact, min_reporting).select(F.col("report_date").alias("day"), "is_complete_day")
        series = series.join(gate, "day", "left")
        value = F.when(F.col("is_complete_day"), value)
    return series.select("series_key", "day", value.alias("value"))


def state_series(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """One series per state with fact rows, keyed by state name, from its own first to its own last day."""
    names = dim_state.select("state_id", F.col("state_name").alias("series_key"))
    rows = fact.join(names, "state_id").select("series_key", F.col("report_date").alias("day"),
                                               F.col("energy_met_mu").cast("double").alias("value"))
    spans = rows.groupBy("series_key").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    return _calendar(spans).join(rows, ["series_key", "day"], "left").select("series_key", "day", "value")


def interpolate_gaps(series: DataFrame, limit: int = FILL_LIMIT) -> DataFrame:
    """Fill the first ``limit`` days of each gap on the line across it; repeat the last value after the end.

    The last known value before every row and the first one after it are both
    running values, one in ascending and one in descending order of days, so
    the time grows with a series' length and not with its square.
    """
    order = Window.partitionBy("series_key").orderBy("day")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("series_key").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("value").isNotNull()
    s = series.withColumn("_pos", F.row_number().over(order))
    s = (s.withColumn("_a", F.last("value", ignorenulls=True).over(before))
         .withColumn("_a_pos", F.last(F.when(known, F.col("_pos")), ignorenulls=True).over(before))
         .withColumn("_b", F.last("value", ignorenulls=True).over(after))
         .withColumn("_b_pos", F.last(F.when(known, F.col("_pos")), ignorenulls=True).over(after)))
    k = F.col("_pos") - F.col("_a_pos")
    gap = F.col("_b_pos") - F.col("_a_pos")
    line = F.col("_a") + (F.col("_b") - F.col("_a")) * k / gap
    fill = (F.when(known | F.col("_a").isNull() | (k > limit), F.lit(None).cast("double"))
            .when(F.col("_b").isNull(), F.col("_a"))
            .otherwise(line))
    return s.select("series_key", "day", F.coalesce(F.col("value"), fill).alias("value"),
                    (~known & fill.isNotNull()).alias("filled"))


def holdout_split(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Mark the last ``horizon`` days of each series 'test' and the earlier days 'train'."""
    from_end = F.row_number().over(Window.partitionBy("series_key").orderBy(F.col("day").desc()))
    return series.select("series_key", "day", "value",
                         F.when(from_end <= horizon, "test").otherwise("train").alias("split"))


def _decompose(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    out = pd.DataFrame({"series_key": pdf["series_key"].values, "day": pdf["day"].values,
                        "observed": pdf["value"].values.astype(float)})
    if pdf["value"].isna().any():
        for c in ("trend", "seasonal", "resid"):
            out[c] = None
        out["status"] = "gaps"
        return out
    trend, seasonal, resid = stats.stl(out["observed"].values)
    out["trend"], out["seasonal"], out["resid"] = trend, seasonal, resid
    out["status"] = "ok"
    return out


def stl_decompose(series: DataFrame) -> DataFrame:
    """Robust weekly STL of every series; a series that still holds a NULL gets status 'gaps' and NULL parts."""
    return series.select("series_key", "day", "value").groupBy("series_key").applyInPandas(_decompose, STL_SCHEMA)


def trend_slope(parts: DataFrame) -> DataFrame:
    """Least-squares slope of each series' trend on elapsed days, per year; NULL for status 'gaps'.

    The slope is ``regr_slope``, a built-in aggregate, so no series is
    gathered in one place; it does not depend on where day zero lies.
    """
    per = parts.groupBy("series_key").agg(F.regr_slope("trend", F.unix_date("day").cast("double")).alias("_s"),
                                          F.first("status").alias("status"))
    return per.select("series_key", F.when(F.col("status") == "ok", F.col("_s") * DAYS_PER_YEAR)
                      .alias("trend_slope_mu_per_year"), "status")


def weekday_profile(parts: DataFrame) -> DataFrame:
    """Mean seasonal component per series and English weekday name, ascending within a series."""
    ok = parts.filter(F.col("status") == "ok")
    return (ok.groupBy("series_key", F.date_format("day", "EEEE").alias("day_name"))
            .agg(F.avg("seasonal").alias("mean_seasonal"))
            .orderBy("series_key", "mean_seasonal"))


def _continued(values: pd.Series, steps: int) -> np.ndarray | None:
    """The forecast of a series' next ``steps`` values; None without two values from the first known one on."""
    values = values.astype(float)
    values = values.loc[values.first_valid_index():] if values.notna().any() else values.iloc[0:0]
    if len(values) < 2:
        return None
    # Gaps longer than the fill limit are bridged linearly for the fit only.
    return stats.sarima_forecast(values.interpolate(limit_direction="forward").values, steps)


def _forecast(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    test = pdf[pdf["split"] == "test"]
    predicted = None if test.empty else _continued(pdf[pdf["split"] == "train"]["value"], len(test))
    if predicted is None:
        return pd.DataFrame({"series_key": pd.Series(dtype=str), "day": pd.Series(dtype=object),
                             "predicted": pd.Series(dtype=float)})
    return pd.DataFrame({"series_key": test["series_key"].values, "day": test["day"].values,
                         "predicted": predicted})


def sarima_forecast(split: DataFrame) -> DataFrame:
    """ARIMA(1,1,1)(1,0,1,7) fitted to each series' training days, forecasting its test days."""
    return (split.select("series_key", "day", "value", "split").groupBy("series_key")
            .applyInPandas(_forecast, FORECAST_SCHEMA))


def forecast_ahead(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The same model fitted to each whole series, forecasting the ``horizon`` days after its last day.

    A series with fewer than two known values gets its days with a NULL forecast.
    """
    def ahead(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        days = pd.date_range(pdf["day"].iloc[-1], periods=horizon + 1)[1:]
        predicted = _continued(pdf["value"], horizon) if pdf["value"].count() > 1 else None
        return pd.DataFrame({"series_key": pdf["series_key"].iloc[0], "day": days.date, "predicted": predicted})

    return series.select("series_key", "day", "value").groupBy("series_key").applyInPandas(ahead, FORECAST_SCHEMA)


def _scored(split: DataFrame, forecast: DataFrame) -> DataFrame:
    test = split.filter(F.col("split") == "test").select("series_key", "day", F.col("value").alias("actual"))
    return test.join(forecast.select("series_key", "day", "predicted"), ["series_key", "day"])


def forecast_mape(split: DataFrame, forecast: DataFrame, floor: float = MAPE_FLOOR) -> DataFrame:
    """Raw MAPE and MAPE over days with actual above ``floor``, per series, with row counts."""
    j = _scored(split, forecast)
    usable = F.col("actual").isNotNull() & (F.col("actual") != 0) & F.col("predicted").isNotNull()
    ape = F.abs(F.col("actual") - F.col("predicted")) / F.abs(F.col("actual"))
    clean = usable & (F.col("actual") > floor)
    return (j.groupBy("series_key")
            .agg(F.count("*").alias("n"), F.count_if(~usable).alias("n_skipped"),
                 (F.avg(F.when(usable, ape)) * 100).alias("mape_raw_pct"),
                 F.count_if(clean).alias("n_clean"), (F.avg(F.when(clean, ape)) * 100).alias("mape_clean_pct"))
            .select("series_key", F.col("n").cast("bigint"), F.col("n_skipped").cast("bigint"), "mape_raw_pct",
                    F.col("n_clean").cast("bigint"), "mape_clean_pct"))


def worst_day_drilldown(split: DataFrame, forecast: DataFrame, fact: DataFrame, dim_state: DataFrame,
                        by_state: bool = False) -> DataFrame:
    """Each series' worst forecast day (earliest on a tie) with the states that did and did not report.

    Fact rows are keyed to the series they belong to ('ALL' and their region,
    or their own name for state series) and joined to the worst days only,
    which are one row per series.
    """
    j = _scored(split, forecast).filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    j = j.withColumn("abs_error", F.abs(F.col("actual") - F.col("predicted")))
    worst = (j.groupBy("series_key")
             .agg(F.min_by(F.struct("day", "actual", "predicted", "abs_error"),
                           F.struct(-F.col("abs_error"), F.col("day"))).alias("_w"))
             .select("series_key", F.col("_w.day").alias("report_date"), "_w.actual", "_w.predicted",
                     "_w.abs_error"))
    names = dim_state.select("state_id", "state_name", "region_code")
    rows = fact.join(names, "state_id")
    keys = F.array(F.col("state_name")) if by_state else F.array(F.lit(ALL_STATES), F.col("region_code"))
    keyed = rows.select(F.explode(keys).alias("series_key"), "report_date", "state_name",
                        F.col("energy_met_mu").cast("double").alias("energy_met_mu"))
    detail = keyed.join(worst.select("series_key", "report_date"), ["series_key", "report_date"])
    counts = detail.groupBy("series_key").agg(F.count("energy_met_mu").alias("states_reporting"),
                                              F.count("*").alias("states_total"))
    reporting = detail.filter(F.col("energy_met_mu").isNotNull()).select("series_key", "state_name", "energy_met_mu")
    out = worst.join(counts, "series_key", "left").join(reporting, "series_key", "left")
    return out.select("series_key", "report_date", "actual", "predicted", "abs_error",
                      F.coalesce(F.col("states_reporting"), F.lit(0)).cast("bigint").alias("states_reporting"),
                      F.coalesce(F.col("states_total"), F.lit(0)).cast("bigint").alias("states_total"),
                      "state_name", "energy_met_mu")
