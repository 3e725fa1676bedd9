"""Loads into a stored warehouse."""

import datetime as dt
from decimal import Decimal

import pytest

from powerpanel import schemas
from powerpanel.operators import warehouse


def staging(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), s, *[Decimal(v)] * 4) for d, s, v in rows],
                                 "report_date date, state string, energy_met_mu decimal(18,3), energy_shortage_mu decimal(18,3), "
                                 "peak_demand_mw decimal(18,3), peak_met_mw decimal(18,3)")


def test_an_empty_load_leaves_a_usable_warehouse(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    seed = spark.createDataFrame([(1, "North", "NR", False), (2, "South", "SR", True)],
                                 "seed_pos long, state_name string, region_code string, is_ut boolean")
    rows = staging(spark, [("2023-12-31", "North", 5), ("2024-01-01", "North", 6), ("2024-01-01", "South", 7)])
    load = lambda df, **options: warehouse.load_warehouse(spark, root, df, seed, **options)
    assert load(rows, since="2030-01-01")["upserted"] == 0
    assert warehouse.read_fact(spark, f"{root}/fact_state_daily").count() == 0
    assert load(rows) == {"upserted": 3, "inserted": 3, "updated": 0}
    assert load(staging(spark, [("2024-01-01", "South", 9), ("2024-01-02", "South", 1)])) == {"upserted": 2, "inserted": 1, "updated": 1}
    fact = warehouse.read_fact(spark, f"{root}/fact_state_daily").collect()
    assert sorted((str(r["report_date"]), r["state_id"], int(r["energy_met_mu"])) for r in fact) == [
        ("2023-12-31", 1, 5), ("2024-01-01", 1, 6), ("2024-01-01", 2, 9), ("2024-01-02", 2, 1)]


def facts(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), i, *[Decimal(v)] * 4, dt.datetime(2025, 1, 1)) for d, i, v in rows],
                                 schemas.FACT_STATE_DAILY)


def test_states_keep_their_ids(spark):
    existing = spark.createDataFrame([(7, "North", "NR", False), (9, "Gone", "ER", False)], schemas.DIM_STATE)
    seed = spark.createDataFrame([(3, "West", "WR", False), (1, "North", "NER", True), (2, "South", "SR", True)],
                                 "seed_pos long, state_name string, region_code string, is_ut boolean")
    assert {tuple(r) for r in warehouse.build_dim_state(seed, existing).collect()} == {
        (7, "North", "NER", True), (9, "Gone", "ER", False), (10, "South", "SR", True), (11, "West", "WR", False)}
