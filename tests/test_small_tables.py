"""Joins with small tables must not shuffle the large one, also where Spark can't tell their size."""

import datetime as dt

import pytest

from powerpanel import schemas
from powerpanel.operators import history, quality, warehouse


@pytest.fixture
def unknown_sizes(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" in plan, "SortMergeJoin" in plan


def test_large_tables_stay_in_place(spark, unknown_sizes):
    lines = spark.createDataFrame([("b.csv", 1), ("a.csv", 2)], "source_file string, line_no long")
    ordered = history.with_line_order(lines, lines)
    assert joins(ordered) == (True, False)
    assert [r["line_no"] for r in ordered.orderBy("_order").collect()] == [2, 1]
    fact = spark.createDataFrame([(dt.date(2024, 1, 1), 1, None, None, None, None, None)], schemas.FACT_STATE_DAILY)
    assert joins(fact.join(quality.complete_days(fact), "report_date")) == (True, False)
    states = spark.createDataFrame([(1, "Ash", "NR", False)], schemas.DIM_STATE)
    staged = fact.drop("state_id", "loaded_at").withColumn("state", fact["report_date"].cast("string"))
    assert joins(warehouse.resolve_states(staged, states)) == (True, False)


def test_an_upsert_counts_keys_in_one_pass(spark, unknown_sizes):
    old = spark.createDataFrame([(1, 1), (1, 1), (2, None)], "a long, b long")
    new = spark.createDataFrame([(1, 1), (2, None), (3, 3), (3, 3)], "a long, b long")
    counts = warehouse.upsert_counts(old, new, ["a", "b"])
    assert joins(counts) == (False, False)
    assert counts.first().asDict() == {"inserted": 2, "updated": 1}
