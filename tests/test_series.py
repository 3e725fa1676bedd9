import datetime as dt

import pytest
from pyspark.sql import functions as F

from powerpanel.operators import series

DAY0 = dt.date(2024, 1, 1)


def _series(spark, key, values):
    rows = [(key, DAY0 + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_key string, day date, value double")


def test_interpolation_fills_three_days_per_gap(spark):
    n = None
    df = _series(spark, "x", [n, 0.0, n, n, n, n, 10.0, n, n, n, n])
    got = series.interpolate_gaps(df).orderBy("day").collect()
    assert [r.value for r in got] == [n, 0.0, 2.0, 4.0, 6.0, n, 10.0, 10.0, 10.0, 10.0, n]
    assert [r.filled for r in got] == [False, False, True, True, True, False, False, True, True, True, False]


def test_holdout_marks_the_last_days(spark):
    df = _series(spark, "x", [float(i) for i in range(10)]).unionByName(_series(spark, "short", [1.0, 2.0]))
    got = series.holdout_split(df, horizon=3).collect()
    x = sorted((r.day, r.split) for r in got if r.series_key == "x")
    assert [s for _, s in x] == ["train"] * 7 + ["test"] * 3
    assert {r.split for r in got if r.series_key == "short"} == {"test"}


def _fact(spark, rows):
    return spark.createDataFrame(
        [(d, s, None if e is None else __import__("decimal").Decimal(str(e))) for d, s, e in rows],
        "report_date date, state_id bigint, energy_met_mu decimal(18,3)")


def test_national_and_regional_series_are_gap_free(spark):
    dim = spark.createDataFrame([(1, "A", "NR", False), (2, "B", "NR", False), (3, "C", "SR", True),
                                 (4, "D", "ER", False)],
                                "state_id bigint, state_name string, region_code string, is_ut boolean")
    d = [DAY0 + dt.timedelta(days=i) for i in range(4)]
    fact = _fact(spark, [(d[0], 1, 10.0), (d[0], 2, 5.0), (d[0], 3, 1.0), (d[1], 3, None), (d[3], 1, 2.5)])
    got = {(r.series_key, r.day): r.value for r in series.national_regional_series(fact, dim).collect()}
    assert len(got) == 4 * 4
    assert got[("ALL", d[0])] == 16.0 and got[("NR", d[0])] == 15.0 and got[("SR", d[0])] == 1.0
    assert got[("SR", d[1])] is None and got[("ALL", d[1])] is None and got[("ALL", d[2])] is None
    assert got[("ER", d[0])] is None and got[("NR", d[3])] == 2.5


def test_state_series_use_their_own_span(spark):
    dim = spark.createDataFrame([(1, "A", "NR", False), (2, "B", "NR", False)],
                                "state_id bigint, state_name string, region_code string, is_ut boolean")
    d = [DAY0 + dt.timedelta(days=i) for i in range(6)]
    fact = _fact(spark, [(d[0], 1, 1.0), (d[5], 1, 2.0), (d[2], 2, 3.0), (d[3], 2, 4.0)])
    got = series.state_series(fact, dim).groupBy("series_key").agg(F.count("*").alias("n")).collect()
    assert {r.series_key: r.n for r in got} == {"A": 6, "B": 2}


def test_stl_slope_and_weekday_profile(spark):
    import math
    values = [100 + 0.5 * i + 20 * math.sin(2 * math.pi * i / 7) + (i % 3) * 0.1 for i in range(140)]
    df = _series(spark, "x", values).unionByName(_series(spark, "gappy", [1.0, None, 3.0]))
    parts = series.stl_decompose(df)
    slopes = {r.series_key: r for r in series.trend_slope(parts).collect()}
    assert slopes["x"].status == "ok"
    assert slopes["x"].trend_slope_mu_per_year == pytest.approx(0.5 * 365.25, rel=0.02)
    assert slopes["gappy"].status == "gaps" and slopes["gappy"].trend_slope_mu_per_year is None
    profile = series.weekday_profile(parts).collect()
    assert {r.series_key for r in profile} == {"x"} and len(profile) == 7
    rows = parts.filter("series_key = 'x'").collect()
    assert all(abs(r.trend + r.seasonal + r.resid - r.observed) < 1e-9 for r in rows)


def test_forecast_scoring(spark):
    split = spark.createDataFrame(
        [("x", DAY0, 100.0, "test"), ("x", DAY0 + dt.timedelta(days=1), 0.0, "test"),
         ("x", DAY0 + dt.timedelta(days=2), 2000.0, "test"), ("x", DAY0 + dt.timedelta(days=3), None, "test"),
         ("x", DAY0 - dt.timedelta(days=1), 5.0, "train")],
        "series_key string, day date, value double, split string")
    forecast = spark.createDataFrame(
        [("x", DAY0, 110.0), ("x", DAY0 + dt.timedelta(days=1), 5.0), ("x", DAY0 + dt.timedelta(days=2), 1500.0),
         ("x", DAY0 + dt.timedelta(days=3), 1.0)], "series_key string, day date, predicted double")
    r = series.forecast_mape(split, forecast, floor=1000).first()
    assert (r.n, r.n_skipped, r.n_clean) == (4, 2, 1)
    assert r.mape_raw_pct == pytest.approx(100 * (0.1 + 0.25) / 2)
    assert r.mape_clean_pct == pytest.approx(25.0)
