"""Feed agreement, gap periods, heat link and run audit over small tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from powerpanel import schemas
from powerpanel.operators import followup, reports

PAGE = "<table><tr><td>State</td><td>Energy Met</td></tr><tr><td>Ash</td><td>5</td></tr><tr><td>Birch</td><td>6</td></tr></table>"


def day(d):
    return dt.date(2024, 1, d)


def staged(spark, rows):
    return spark.createDataFrame([(day(d), s, None if v is None else Decimal(v), None, None, None) for d, s, v in rows],
                                 schemas.STATE_STAGING)


def test_feeds_are_compared_where_both_cover_the_dates(spark):
    old = staged(spark, [(1, "Ash", 9), (2, "Ash", 100), (3, "Ash", 100), (4, "Ash", None), (3, None, 1)])
    new = staged(spark, [(2, "Ash", 105), (3, "Ash", 106), (4, "Ash", 7), (4, "Birch", 1), (9, "Ash", 1)])
    assert {r["state"]: tuple(r)[1:] for r in followup.feed_agreement(old, new).collect()} == {
        "Ash": (3, 0, 0, 2, 1, 1.055), None: (0, 1, 0, 0, 0, None), "Birch": (0, 0, 1, 0, 0, None)}
    assert followup.feed_agreement(old, new.limit(0)).count() == 0
    assert followup.feed_agreement(old.filter("report_date < '2024-01-02'"), new).count() == 0


def fact_and_states(spark, rows):
    fact = spark.createDataFrame([(day(d), s, e, None, p, None, None) for d, s, e, p in rows], schemas.FACT_STATE_DAILY)
    return fact, spark.createDataFrame([(1, "Ash", "NR", False), (2, "Birch", "NR", False)], schemas.DIM_STATE)


def test_gaps_split_by_kind(spark):
    fact, states = fact_and_states(spark, [(1, 1, Decimal(1), None), (3, 1, None, None), (4, 1, None, None), (5, 1, Decimal(0), None),
                                           (6, 1, None, None)])
    assert {tuple(r) for r in followup.data_gap_periods(fact, states).collect()} == {
        ("Ash", "no_row", day(2), day(2), 1), ("Ash", "no_value", day(3), day(4), 2), ("Ash", "no_value", day(6), day(6), 1),
        ("Birch", "no_row", day(1), day(6), 6)}
    assert followup.data_gap_periods(fact.limit(0), states).count() == 0


def test_spikes_on_hot_days(spark):
    fact, states = fact_and_states(spark, [(i + 1, 1, None, Decimal(p)) for i, p in enumerate([10, 12, 11, 50, 11])])
    heat = spark.createDataFrame([(day(d), 1, None, None, Decimal(t), None) for d, t in ((1, 24), (2, 23), (4, 30))],
                                 schemas.FACT_WEATHER_DAILY)
    assert [tuple(r) for r in followup.spike_heat_link(fact, heat, states).collect()] == [("Ash", 3, 2, 1, 1, 0.5, 0.0)]


def test_runs_that_lost_data_stand_out(spark):
    good, bad = "landing/psp/a/01.01.24_NLDC_PSP.xls", "landing/psp/a/notice.pdf"
    files = spark.createDataFrame([(p, dt.datetime(2024, 1, 2), 1, bytearray(c.encode())) for p, c in ((good, PAGE), (good, PAGE), (bad, "x"))],
                                  schemas.LANDED_FILES)
    runs = spark.createDataFrame([("psp/a", i, day(1), s, n) for i, s, n in (
        (1, "ok", 2), (1, "ok", 2), (2, "ok", 0), (3, "ok", 0), (4, "ok", 0), (5, "outage", None), (6, "ok", 3))], schemas.RUN_LOG)
    handed = spark.createDataFrame([(1, good), (1, good), (1, bad), (2, good), (3, bad), (3, "gone"), (9, good)], "run_id long, path string")
    aliases = spark.createDataFrame([], "source string, alias string, canonical string")
    audit = followup.load_run_audit(runs, handed, reports.parse_files(files), aliases)
    assert {r["run_id"]: tuple(r)[4:] for r in audit.collect()} == {
        1: (2, 0, 1, 2, "ok"), 2: (1, 0, 0, 2, "lost"), 3: (2, 1, 1, 0, "no_rows"), 4: (0, 0, 0, 0, "no_file"),
        5: (0, 0, 0, 0, "outage"), 6: (0, 0, 0, 0, "unexplained")}
