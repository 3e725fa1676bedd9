"""Made-up weather payloads through flattening, id checks, the weather fact and the regression on temperature."""

import datetime as dt
import json
from decimal import Decimal

import numpy as np
import pytest

from powerpanel import schemas
from powerpanel.operators import fiscal, regression, warehouse, weather

T1, T2 = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 6)


def payload(days, *arrays):
    names = ["temperature_2m_max", "temperature_2m_min", "temperature_2m_mean"]
    return json.dumps({"daily": {"time": days, **dict(zip(names, arrays))}})


@pytest.fixture(scope="module")
def tables(spark):
    rows = [("Oak", T1, payload(["2025-01-01", "2025-01-02"], [10.5, 11], [1, 2], [5.5, None])),
            ("Oak", T2, payload(["2025-01-02", "2025-01-03"], [None, 13], [3, 3], [7, 8])),
            ("Elm", T2, payload(["2025-01-02"], [30], [20], [25])), ("Fir", T1, payload(["2025-01-02"], [1], [1], [1])),
            ("Oak", dt.datetime(2025, 1, 7), '{"error": true}'), ("Elm", T1, payload(["2025-01-01"], [1, 2], [1], [1])),
            ("Elm", dt.datetime(2025, 1, 8), "not json"), ("Unlisted", T1, payload(["2025-01-01"], [1], [1], [1]))]
    cities = [("Oak", 0.0, 0.0, 1, "Ash"), ("Elm", 0.0, 0.0, 1, "Ash"), ("Fir", 0.0, 0.0, 2, "Ash"), ("Yew", 0.0, 0.0, 99, "Ash")]
    return (spark.createDataFrame(rows, "city string, fetched_at timestamp, payload string"),
            spark.createDataFrame(cities, "city string, lat double, lon double, state_id long, state_name string"),
            spark.createDataFrame([(1, "Ash", "NR", False), (2, "Birch", "NR", False)], schemas.DIM_STATE))


def numbers(row, names):
    return [None if row[n] is None else float(row[n]) for n in names]


def test_flattening_takes_the_latest_fetch_of_a_day_whole(tables):
    payloads, cities, _ = tables
    got = {(r.city, str(r.report_date)): numbers(r, schemas.TEMPERATURES) for r in weather.flatten(payloads, cities).collect()}
    assert got == {("Oak", "2025-01-01"): [10.5, 1, 5.5], ("Oak", "2025-01-02"): [None, 3, 7], ("Oak", "2025-01-03"): [13, 3, 8],
                   ("Elm", "2025-01-02"): [30, 20, 25], ("Fir", "2025-01-02"): [1, 1, 1]}
    bad = weather.quarantine(weather.parse_payloads(payloads)).collect()
    assert sorted((r.city, r.fetched_at.day) for r in bad) == [("Elm", 5), ("Elm", 8), ("Oak", 7)]


def test_cities_with_a_wrong_state_are_named_and_left_out(spark, tables, tmp_path):
    payloads, cities, states = tables
    wrong = weather.verify_id_mapping(cities, states).collect()
    assert sorted((r.city, r.state_id, r.dim_state_name) for r in wrong) == [("Fir", 2, "Birch"), ("Yew", 99, None)]
    flat = weather.flatten(payloads, cities)
    with pytest.raises(weather.CityMappingError, match="Fir"):
        weather.weather_rows(flat, cities, states)
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    rows = weather.weather_rows(flat, cities, states, strict=False, since="2025-01-02")
    for counts in ({"inserted": 2, "updated": 0}, {"inserted": 0, "updated": 2}):
        assert warehouse.upsert_fact_table(spark, str(tmp_path / "fact"), rows, schemas.FACT_WEATHER_DAILY) == counts
    fact = warehouse.read_fact(spark, str(tmp_path / "fact"), schemas.FACT_WEATHER_DAILY)
    # Both cities were fetched at the same time on 2 January, so the smaller name counts.
    assert {str(r.report_date): numbers(r, schemas.TEMPERATURES) for r in fact.collect()} == {
        "2025-01-02": [30, 20, 25], "2025-01-03": [13, 3, 8]}


def state_days(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), s, Decimal(str(v)), None, Decimal(str(p)), None, T1) for d, s, v, p in rows],
                                 schemas.FACT_STATE_DAILY)


def test_energy_is_paired_with_temperature(spark, tables):
    _, _, states = tables
    fact = state_days(spark, [("2025-01-02", 1, 7, 1), ("2025-01-03", 1, 8, 1), ("2025-01-02", 2, 9, 1)])
    temps = spark.createDataFrame([(dt.date(2025, 1, 2), 1, Decimal("21.5"))], "report_date date, state_id long, tmean_c decimal(18,3)")
    rows = weather.weather_demand_join(fact, temps, states).collect()
    assert [(str(r.report_date), r.state_id, r.state_name, r.energy_met_mu, r.tmean_c) for r in rows] == [("2025-01-02", 1, "Ash", 7.0, 21.5)]
    with pytest.raises(ValueError):
        weather.weather_demand_join(fact, temps, states, "Nowhere")


def test_energy_rises_with_heat_on_hot_days(spark):
    heat = [24.5, 26.0, 27.5, 29.0, 30.0, 33.0, 35.0, 31.0]
    noise = [0.5, -0.5, 0.25, -0.25, 0.75, -0.75, 0, 0]
    rows = [(dt.date(2025, 5, i + 1), 1, "Ash", 10 + 3 * x + e, x) for i, (x, e) in enumerate(zip(heat, noise))]
    rows += [(dt.date(2025, 1, 1), 1, "Ash", 900.0, 5.0)]
    pairs = spark.createDataFrame(rows, "report_date date, state_id long, state_name string, energy_met_mu double, tmean_c double")
    row = regression.cooling_regression(pairs).first()
    (slope, intercept), energy = np.polyfit(heat, [r[3] for r in rows[:-1]], 1), np.array([r[3] for r in rows[:-1]])
    rest = energy - intercept - slope * np.array(heat)
    error = np.sqrt((rest ** 2).sum() / 6 / ((np.array(heat) - np.mean(heat)) ** 2).sum())
    assert (row.n, row.slope, row.intercept, row.se_slope) == (8, *map(pytest.approx, (slope, intercept, error)))
    assert row.r2 == pytest.approx(1 - rest.var() / energy.var()) and row.f_stat == pytest.approx((slope / error) ** 2)
    assert row.p_slope == pytest.approx(row.p_f) and row.p_slope < 1e-6


def test_peak_ratio_of_a_fiscal_year(spark, tables):
    fact = state_days(spark, [("2024-04-01", 1, 24, 1500), ("2024-04-02", 1, 48, 1800), ("2025-04-01", 1, 24, 1)])
    rows = fiscal.fy_peak_ratio(fact, tables[2], warehouse.build_dim_date(fact), min_days=2).collect()
    assert [(r.state_name, r.fin_year, r.days_reported, r.peak_to_avg_ratio) for r in rows] == [
        ("Ash", "2024-2025", 2, pytest.approx(1800 / 1500))]
