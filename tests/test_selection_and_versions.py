"""Measures for any selection, restated values, state figures and forecasts, over small made-up facts."""

import datetime as dt
from decimal import Decimal

import pytest

from powerpanel import schemas
from powerpanel.operators import measures, restated, scorecard, series, warehouse

STATES = [(1, "Ash", "NR", False), (2, "Birch", "NR", True), (3, "Cedar", "SR", False), (4, "Dune", "SR", False)]


@pytest.fixture(scope="module")
def panel(spark):
    """Fourteen months up to the end of a leap-year February; state 4 never reports, some days are incomplete."""
    first, rows = dt.date(2023, 1, 1), []
    for n in range(425):
        for s in (1, 2, 3):
            energy = None if n % 11 == s else Decimal(n % 7 + s)
            rows.append((first + dt.timedelta(n), s, energy, Decimal(n % 3), Decimal(100 * s + n % 13), None, None))
    fact = spark.createDataFrame(rows, schemas.FACT_STATE_DAILY).cache()
    return fact, spark.createDataFrame(STATES, schemas.DIM_STATE), warehouse.build_dim_date(fact)


def test_selection_by_month_equals_the_month_grid(panel):
    grid = {(r["region_code"], r["month"].year, r["month"].month): r[2:] for r in measures.measure_grid(*panel, min_reporting=3).collect()}
    rows = measures.measure_selection(*panel, ["region_code"], ["year", "month"], min_reporting=3).collect()
    found = {tuple(r[:3]): r[3:] for r in rows if None not in r[:3]}
    assert found.keys() == grid.keys()
    for key, expected in grid.items():
        assert [v is None for v in found[key]] == [v is None for v in expected], key
        assert [v or 0 for v in found[key]] == pytest.approx([v or 0 for v in expected], rel=1e-6), key
    assert len(rows) == 3 * (14 + 2 + 12 + 1)


def test_subtotals_and_completeness_of_a_selection(panel):
    fact, states, dates = panel
    rows = measures.measure_selection(fact, states, dates, ["region_code"], [], "state_id in (1, 4)", "year = 2024", 3).collect()
    complete = [n for n in range(365, 425) if n % 11 not in (1, 2, 3)]
    total = sum(n % 7 + 1 for n in complete)
    assert {r["region_code"]: r["total_energy_mu"] for r in rows} == {"NR": total, "SR": None, None: total}
    assert measures.measure_selection(fact, states, dates, ["region_code"], [], "false").count() == 0


def test_restated_values_compare_neighbouring_versions(spark):
    def row(day, state, energy, feed, file, n):
        return dt.date(2024, 1, day), state, None if energy is None else Decimal(energy), (feed, None, file, n)

    versions = [row(1, "Ash", 5, 0, "a", 2), row(1, "Ash", 5, 0, "a", 2), row(1, "Ash", 6, 0, "a", 9), row(1, "Ash", 5, 1, "r", 1),
                row(2, "Ash", 5, 0, "a", 3), row(2, "Ash", 5, 0, "b", 3), row(3, None, None, 0, "a", 4), row(3, None, 1, 0, "b", 4),
                row(4, "Ash", None, 0, "a", 5), row(4, "Ash", None, 0, "b", 5), row(5, "Ash", 7, 0, "a", 6), row(5, "Ash", None, 0, "b", 6)]
    df = spark.createDataFrame(versions, "report_date date, state string, energy_met_mu decimal(18,3), "
                                         "place struct<feed int, time timestamp, file string, row long>")
    assert sorted([tuple(r)[0].day, *tuple(r)[1:]] for r in restated.restated_values(df).collect()) == [
        [1, "Ash", 3, 2, 5, 5], [3, None, 2, 1, None, 1], [5, "Ash", 2, 1, 7, None]]


def test_energy_ranks_share_a_rank_between_equal_totals(spark):
    rows = [(dt.date(2024, 1, 1), s, e, None, None, None, None) for s, e in
            [(1, Decimal(30)), (2, Decimal(50)), (3, Decimal(30)), (4, None), (5, Decimal(10))]]
    ranks = scorecard.energy_ranks(spark.createDataFrame(rows, schemas.FACT_STATE_DAILY)).collect()
    assert {r["state_id"]: (r["energy_rank"], r["pct_share_national"]) for r in ranks} == {
        4: (1, None), 2: (2, 41.67), 1: (3, 25.0), 3: (3, 25.0), 5: (5, 8.33)}


def test_scorecard_has_every_state(panel, spark):
    cooling = spark.createDataFrame([("Ash", 0.5, 0.9)], "state_name string, slope double, r2 double")
    rows = {r["state_name"]: r for r in scorecard.state_scorecard(*panel, cooling).collect()}
    assert rows.keys() == {"Ash", "Birch", "Cedar", "Dune"}
    assert (rows["Ash"]["cooling_slope"], rows["Ash"]["energy_rank"], rows["Cedar"]["energy_rank"]) == (0.5, 3, 1)
    assert tuple(rows["Dune"])[1:] == ("SR", *[None] * 8, 100.0)


def test_forecast_continues_each_series(spark):
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(n) for n in range(60)]
    rows = [("week", d, float(100 + d.weekday())) for d in days] + [("unknown", d, 1.0 if d == first else None) for d in days]
    df = spark.createDataFrame(rows, schemas.SERIES)
    ahead = sorted(series.forecast_ahead(df, 5).collect())
    assert [(r["series_key"], r["day"]) for r in ahead] == [(k, days[-1] + dt.timedelta(n)) for k in ("unknown", "week") for n in range(1, 6)]
    assert all(r["predicted"] is None for r in ahead[:5]) and all(90 < r["predicted"] < 115 for r in ahead[5:])
