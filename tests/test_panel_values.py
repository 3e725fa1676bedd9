"""Analyses, quality checks and measures over small facts with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from powerpanel import schemas
from powerpanel.operators import analytics, measures, quality, warehouse

LOADED = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def states(spark):
    return spark.createDataFrame([(1, "Ash", "NR", False), (2, "Birch", "NR", False), (3, "Cedar", "SR", True),
                                  (4, "Dune", "SR", False)], schemas.DIM_STATE)


def fact_of(spark, rows):
    """Rows of (date, state_id, energy, shortage, peak demand, peak met); measures left out are NULL."""
    def number(values, i):
        return Decimal(str(values[i])) if i < len(values) and values[i] is not None else None

    return spark.createDataFrame([(dt.date.fromisoformat(d), s, *[number(v, i) for i in range(4)], LOADED)
                                  for d, s, *v in rows], schemas.FACT_STATE_DAILY)


def calendar_of(fact):
    return warehouse.build_dim_date(fact)


def values(df):
    return [tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.collect()]


def test_ranking_shares_ranks_between_equal_totals(spark, states):
    fact = fact_of(spark, [("2024-01-01", 1, 20), ("2024-01-02", 1, 30), ("2024-01-01", 3, 25), ("2024-01-01", 2, 25),
                           ("2024-01-02", 2, None)])
    assert values(analytics.state_ranking(fact, states)) == [
        (1, "Ash", 50.0, 50.0), (2, "Birch", 25.0, 25.0), (2, "Cedar", 25.0, 25.0)]
    assert values(analytics.state_ranking(fact, states, top=1)) == [(1, "Ash", 50.0, 50.0)]


def test_rolling_peak_counts_rows_not_days(spark, states):
    fact = fact_of(spark, [("2024-01-01", 1, 0, 0, 5), ("2024-01-09", 1), ("2024-01-10", 1), ("2024-01-11", 1, 0, 0, 4)])
    assert sorted(values(analytics.rolling_peaks(fact, states, frame=2)), key=lambda r: r[1]) == [
        ("Ash", "2024-01-01", 5.0, 5.0), ("Ash", "2024-01-09", None, 5.0), ("Ash", "2024-01-10", None, None),
        ("Ash", "2024-01-11", 4.0, 4.0)]


def test_hotspots_begin_at_the_threshold(spark, states):
    days = [f"2024-01-{d:02d}" for d in range(1, 21)]
    fact = fact_of(spark, [(d, s, 1, 1 if i < s + 1 else (None if i % 2 else 0)) for s in (1, 2) for i, d in enumerate(days)])
    hotspots = analytics.shortage_hotspots(fact, states)
    assert values(hotspots) == [("Birch", "2024-01-01", 20, 3, 15.0)]
    assert [r[:2] for r in values(analytics.hotspot_persistence(hotspots, analytics.load_factor(fact, states)))] == [
        ("Birch", 1), ("Ash", 0)]


def test_weekend_effect_leaves_out_regions_without_weekends(spark, states):
    fact = fact_of(spark, [("2024-01-05", 1, 0, 0, 100), ("2024-01-06", 1, 0, 0, 80), ("2024-01-07", 2, 0, 0, 100),
                           ("2024-01-05", 3, 0, 0, 7)])
    assert values(analytics.weekend_effect(fact, states, calendar_of(fact))) == [("NR", 100.0, 90.0, -10.0)]


def test_seasonal_profile_without_a_season(spark, states):
    fact = fact_of(spark, [("2024-01-10", 1, 0, 0, 80), ("2024-04-10", 1, 0, 0, 100), ("2024-04-11", 1, 0, 0, 101),
                           ("2024-08-10", 1, 0, 0, 90), ("2024-08-10", 2, 0, 0, 3)])
    assert values(analytics.seasonal_profile(fact, states, calendar_of(fact))) == [
        ("Ash", 100.5, 90.0, 80.0, 1.26), ("Birch", None, 3.0, None, None)]


def test_load_factor_means_skip_their_own_nulls(spark, states):
    fact = fact_of(spark, [("2024-01-01", 1, 24, 0, 0, 2000), ("2024-01-02", 1, None, 0, 0, 1000), ("2024-01-03", 1, 12),
                           ("2024-01-01", 2, 24, 0, 0, 0)])
    assert values(analytics.load_factor(fact, states)) == [("Ash", 1500.0, 750.0, 0.5), ("Birch", 0.0, 1000.0, None)]


def test_spikes_compare_with_earlier_rows_only(spark, states):
    fact = fact_of(spark, [(f"2024-01-0{i + 1}", 1, 0, 0, v) for i, v in enumerate([10, 12, 11, 14])])
    assert values(analytics.demand_spikes(fact, states, frame=3)) == [("Ash", "2024-01-04", 14.0, 11.0, 1.0, True)]


def test_spikes_cost_the_same_for_any_frame(spark, states):
    fact = fact_of(spark, [(f"2024-01-0{i + 1}", 1, 0, 0, v) for i, v in enumerate([7, 7, None, 7, 7.001])])
    spikes = analytics.demand_spikes(fact, states, frame=90)
    assert values(spikes) == [("Ash", "2024-01-05", 7.001, 7.0, 0.0, True)]
    assert "-90, -1)" not in spikes._jdf.queryExecution().optimizedPlan().toString()


def test_growth_needs_adjacent_years(spark, states):
    fact = fact_of(spark, [("2020-04-01", 1, 100), ("2021-04-01", 1, 110), ("2023-04-01", 1, 500), ("2020-04-01", 2, 1),
                           ("2022-04-01", 2, 9)])
    assert values(analytics.growth_leaders(fact, states, calendar_of(fact), min_days=1)) == [("Ash", 1, 10.0)]


def test_national_growth_is_rounded_once(spark):
    months = [f"{2023 + m // 12}-{m % 12 + 1:02d}-01" for m in range(13)]
    fact = fact_of(spark, [(d, 1, "2000000.000" if i < 12 else "2000099.999") for i, d in enumerate(months)])
    rows = values(analytics.national_trend(fact))
    assert rows[0] == ("2023-01-01", 2000000.0, None, None)
    assert rows[12] == ("2024-01-01", 2000099.999, 2000000.0, 0.0)


def test_days_count_from_thirty_reporters_on(spark):
    fact = fact_of(spark, [("2024-01-01", s, 0 if s == 1 else 1) for s in range(1, 31)]
                   + [("2024-01-02", s, None if s == 1 else 1) for s in range(1, 31)])
    national = quality.national_daily(fact)
    assert sorted(values(national)) == [("2024-01-01", 29.0, 30), ("2024-01-02", None, 29)]
    assert sorted(values(quality.reporting_distribution(national))) == [(29, 1, 0.5), (30, 1, 0.5)]


def test_coverage_and_load_summary(spark, states):
    fact = fact_of(spark, [("2024-01-01", 1, 1), ("2024-01-03", 1), ("2024-01-02", 3, 1)])
    assert sorted(values(quality.coverage_audit(fact, states))) == [
        ("Ash", 3, 2, 1, 33.33), ("Birch", 3, 0, 3, 100.0), ("Cedar", 3, 1, 2, 66.67), ("Dune", 3, 0, 3, 100.0)]
    assert sorted(values(quality.load_summary(fact, states)), key=str) == [
        ("NR", 2, "2024-01-01", "2024-01-03"), ("SR", 1, "2024-01-02", "2024-01-02"), (None, 3, "2024-01-01", "2024-01-03")]
    empty = fact.limit(0)
    assert values(quality.load_summary(empty, states)) == [(None, 0, None, None)]
    assert values(quality.coverage_audit(empty, states)) == []


def test_measures_of_a_month(spark, states):
    fact = fact_of(spark, [("2023-01-31", 1, 1000, 0, 50), ("2024-01-30", 1, 600, "0.817", 70), ("2024-01-31", 2, 500, 0, 90)])
    grid = measures.measure_grid(fact, states, calendar_of(fact), "region_code", min_reporting=1)
    rows = {(r["region_code"], str(r["month"])): r for r in grid.collect()}
    assert len(rows) == 2 * 13
    month = rows["NR", "2024-01-01"]
    assert month["total_energy_mu"] == 1100 and month["peak_demand_mw"] == 90 and month["rolling_avg_mu"] == 550
    assert month["energy_yoy_fraction"] == pytest.approx(0.1, rel=1e-12)
    assert month["shortage_rate_fraction"] == pytest.approx(0.817 / 1100.817, rel=1e-12)
    assert month["peak_to_avg"] == pytest.approx(90 / (1100 * 1000 / 48), rel=1e-6)
    assert rows["SR", "2024-01-01"]["total_energy_mu"] is None


def test_display_names_lose_the_prefix_only_at_the_start(spark):
    dim = spark.createDataFrame([(1, "United Ash", "NR", False), (2, "Birch United ", "NR", False)], schemas.DIM_STATE)
    short = measures.map_display_name(dim, measures.prefix_display_names(dim, "United "))
    assert sorted(values(short)) == [("Birch United ", "Birch United "), ("United Ash", "Ash")]


def test_every_broken_rule_is_counted(spark):
    states = spark.createDataFrame([(1, "Ash"), (1, "Birch"), (2, "Birch"), (None, "Cedar"), (None, None)], "state_id long, state_name string")
    dates = spark.createDataFrame([(dt.date(2024, 1, d) if d else None,) for d in (1, 2, 2, None)], "date_id date")
    day, late = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    rows = [(day, 1, LOADED), (day, 1, None), (day, 1, None), (late, 1, LOADED), (day, 9, LOADED), (None, 9, None), (day, None, LOADED),
            (late, 9, LOADED)]
    fact = spark.createDataFrame(rows, "report_date date, state_id long, loaded_at timestamp")
    got = quality.constraint_violations(states, dates, fact, fact.limit(0)).collect()
    assert {(r.table_name, r.constraint_name): r.violations for r in got} == {
        ("dim_state", "null_key"): 2, ("dim_state", "duplicate_key"): 2, ("dim_state", "null_name"): 1, ("dim_state", "duplicate_name"): 2,
        ("dim_date", "null_key"): 1, ("dim_date", "duplicate_key"): 2,
        ("fact_state_daily", "null_key"): 2, ("fact_state_daily", "duplicate_key"): 3, ("fact_state_daily", "orphan_date"): 2,
        ("fact_state_daily", "orphan_state"): 3, ("fact_state_daily", "null_loaded_at"): 3,
        **{("fact_weather_daily", name): 0 for name in ("null_key", "duplicate_key", "orphan_date", "orphan_state", "null_loaded_at")}}
    assert len(got) == 16


def test_the_rolling_average_reaches_back_over_a_short_february(spark, states):
    fact = fact_of(spark, [("2023-01-30", 1, 100), ("2023-01-31", 1, 10), ("2023-03-01", 1, 20)])
    grid = measures.measure_grid(fact, states, calendar_of(fact), "region_code", min_reporting=1)
    got = {str(r.month): r.rolling_avg_mu for r in grid.filter("region_code = 'NR'").collect()}
    assert got["2023-03-01"] == 15.0 and got["2023-01-01"] == 55.0


def test_the_dashboard_table_has_names_calendar_and_temperature(spark, states):
    fact = fact_of(spark, [("2024-01-06", 1, 10, 1, 5, 4), ("2024-01-06", 3)])
    weather = spark.createDataFrame([(dt.date(2024, 1, 6), 1, Decimal("21.5"))], "report_date date, state_id long, tmean_c decimal(18,3)")
    rows = {r.state_name: r for r in quality.dashboard_daily(fact, states, calendar_of(fact), weather, min_reporting=1).collect()}
    ash, cedar = rows["Ash"], rows["Cedar"]
    assert (ash.region_code, float(ash.energy_met_mu), float(ash.tmean_c), ash.is_weekend, ash.season, ash.fin_year) == (
        "NR", 10.0, 21.5, True, "Winter", "2023-2024")
    assert (ash.states_reporting_energy, ash.is_complete_day, cedar.tmean_c, cedar.energy_met_mu) == (1, True, None, None)


def test_measures_read_the_fact_once_besides_counting_reporters(spark, states, tmp_path):
    fact_of(spark, [("2024-02-01", 1, 1)]).write.parquet(str(tmp_path / "fact"))
    fact = spark.read.parquet(str(tmp_path / "fact"))
    days = spark.sql("select date'2024-02-01' as date_id")
    for entity in ("region_code", "state_name"):
        plan = measures.measure_grid(fact, states, days, entity, min_reporting=1)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("] parquet") == 2
