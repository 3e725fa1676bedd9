from decimal import Decimal

from pyspark.sql import functions as F

from powerpanel.operators import history, staging

COLS = ("source_file string, line_no bigint, date_str string, state string, max_demand_met string, "
        "shortage_during_peak string, energy_met string, drawl_schedule string, od_ud string, max_od string, "
        "energy_shortage string")


def _lines(spark, rows):
    return spark.createDataFrame([r[:4] + (r[4], r[5], r[6], None, None, None, r[7]) for r in rows], COLS)


def _aliases(spark):
    return spark.createDataFrame([("history", "NR-Gamma", "Gamma"), ("report", "Old Gamma", "Gamma")],
                                 "source string, alias string, canonical string")


def _nonstate(spark):
    return spark.createDataFrame([("Bulk Buyer Ltd", "bulk consumer")], "entity_name string, kind string")


def test_last_line_per_key_and_exclusions(spark):
    # Made-up export lines: repeats, a correction, aliases, padding, a non-state entity and bad cells.
    rows = [("a.csv", 2, "2021-04-01", "Gamma", "1,200", "5", "30.5", "0.1"),
            ("a.csv", 2, "2021-04-01", "Gamma", "1,200", "5", "30.5", "0.1"),
            ("a.csv", 9, "2021-04-01", " NR-Gamma\t", "1200", "NaN", "31.25", "-"),
            ("a.csv", 3, "2021-13-01", "Gamma", "1", "1", "1", "1"),
            ("a.csv", 4, "2021-04-02", "Bulk Buyer Ltd", "10", "0", "2", "0"),
            ("b.csv", 2, "2021-04-02", "Gamma", "1.1e+03", "", "2,000", "0")]
    lines = _lines(spark, rows)
    tidy = {(str(r.report_date), r.state): r
            for r in history.history_staging(lines, _aliases(spark), _nonstate(spark)).collect()}
    assert set(tidy) == {("2021-04-01", "Gamma"), ("2021-04-02", "Gamma")}
    first = tidy[("2021-04-01", "Gamma")]
    assert first.energy_met_mu == Decimal("31.250") and first.energy_shortage_mu is None
    assert first.peak_met_mw == Decimal("1200.000") and first.peak_demand_mw == Decimal("1200.000")
    second = tidy[("2021-04-02", "Gamma")]
    assert second.energy_met_mu is None and second.peak_met_mw == Decimal("1100.000")
    excluded = history.history_excluded(lines, _aliases(spark), _nonstate(spark)).collect()
    assert [(r.line_no, r.state) for r in excluded] == [(4, "Bulk Buyer Ltd")]


def test_newest_batch_wins_in_the_merge(spark):
    schema = ("report_date date, state string, energy_met_mu decimal(18,3), energy_shortage_mu decimal(18,3), "
              "peak_demand_mw decimal(18,3), peak_met_mw decimal(18,3)")
    import datetime as dt
    d = dt.date(2025, 1, 1)
    old = spark.createDataFrame([(d, "A", Decimal(1), None, None, None), (d, "B", Decimal(2), None, None, None)], schema)
    new = spark.createDataFrame([(d, "A", None, Decimal(3), None, None)], schema)
    got = {r.state: r for r in staging.merge_staging([old, new], staging.STATE_KEY).collect()}
    assert got["A"].energy_met_mu is None and got["A"].energy_shortage_mu == Decimal(3)
    assert got["B"].energy_met_mu == Decimal(2)


def test_merges_aggregate_without_a_sort(spark):
    lines = _lines(spark, [("a.csv", 2, "2021-04-01", "Gamma", "1", "1", "1", "1")])
    tidy = history.history_staging(lines, _aliases(spark), _nonstate(spark))
    for df in (tidy, staging.merge_staging([tidy, tidy], staging.STATE_KEY)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert " HashAggregate(keys=[report_date" in plan and "SortAggregate(key=[report_date" not in plan


def test_profile_of_an_ingest(spark):
    lines = _lines(spark, [("a.csv", 2, "2021-04-01", "Gamma", "1", "1", "", "1"), ("a.csv", 3, "2021-04-03", "Beta", "", "1", "2", "1"),
                           ("a.csv", 4, "2021-04-02", "Bulk Buyer Ltd", "10", "0", "2", "0")])
    row = history.ingest_profile(history.history_staging(lines, _aliases(spark), _nonstate(spark)),
                                 history.history_excluded(lines, _aliases(spark), _nonstate(spark))).first().asDict()
    assert {k: str(v) for k, v in row.items()} == {k: str(v) for k, v in {
        "rows": 2, "min_date": "2021-04-01", "max_date": "2021-04-03", "n_states": 2, "states": ["Beta", "Gamma"], "null_energy_met": 1,
        "null_energy_shortage": 0, "null_peak_demand": 1, "null_peak_met": 1, "excluded_rows": 1, "excluded_names": ["Bulk Buyer Ltd"]}.items()}


def test_lines_are_dealt_out_before_they_are_combined(spark):
    plan = history.history_staging(_lines(spark, []), _aliases(spark), spark.createDataFrame([], "entity_name string"))
    steps = plan._jdf.queryExecution().analyzed().toString()
    assert steps.index("max_by") < steps.index("RepartitionByExpression [report_date")


def test_more_lines_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(history, "LINES_PER_TASK", 2)
    lines = _lines(spark, [("a.csv", n, f"2021-04-{n % 30 + 1:02}", f"State {n}", "10", "1", "5", "0") for n in range(90)])
    reported = spark.sql("select date'2021-04-02' report_date, 'Gamma' state, 1BD energy_met_mu, 0BD energy_shortage_mu, "
                         "7BD peak_demand_mw, 6BD peak_met_mw")
    for staged, rows in ((history.history_staging(lines, _aliases(spark), _nonstate(spark)), 90),
                         (history.staging_with_reports(lines, _aliases(spark), _nonstate(spark), reported), 91)):
        tasks = [r["count"] for r in staged.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == rows and len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_reports_replace_history_lines_whole(spark):
    # Made-up lines: reports know one of two days and lack its energy.
    lines = _lines(spark, [("a.csv", n, f"2021-04-0{n}", "\u3000Gamma\x1f", "10", "1", "5", "0") for n in (1, 2)])
    reported = spark.sql("select date'2021-04-02' report_date, 'Gamma' state, cast(null as decimal(18,3)) energy_met_mu, "
                         "0.5BD energy_shortage_mu, 7BD peak_demand_mw, 6BD peak_met_mw")
    merged = history.staging_with_reports(lines, _aliases(spark), _nonstate(spark), reported)
    assert merged._jdf.queryExecution().executedPlan().toString().count("partial_max_by(energy_met_mu") == 1
    assert {r.report_date.day: (r.energy_met_mu, r.peak_demand_mw) for r in merged.collect()} == {1: (5, 11), 2: (None, 7)}
