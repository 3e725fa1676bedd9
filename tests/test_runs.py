import datetime as dt

from powerpanel.operators.runs import zero_load_streak


def _brute(rows):
    out, streaks = {}, {}
    for feed, run_id, _, status, loaded in sorted(set(rows), key=lambda r: (r[0], r[1])):
        streak = streaks.get(feed, 0)
        if status == "outage":
            verdict = "outage"
        elif (loaded or 0) == 0:
            streak += 1
            verdict = "warn" if streak == 1 else "fail"
        else:
            streak, verdict = 0, "ok"
        streaks[feed] = streak
        out[run_id] = (streak, verdict, 1 if verdict == "fail" else 0)
    return out


def test_streaks_match_a_sequential_scan(spark):
    d = dt.date(2025, 1, 1)
    rows = [("psp/a", 1, d, "ok", 30), ("psp/a", 2, d, "ok", 0), ("psp/a", 3, d, "outage", None),
            ("psp/a", 4, d, "ok", None), ("psp/a", 5, d, "ok", 0), ("psp/a", 6, d, "ok", 12),
            ("psp/a", 7, d, "ok", 0), ("psp/a", 2, d, "ok", 0),
            ("psp/b", 9, d, "outage", None), ("psp/b", 8, d, "ok", 0), ("psp/b", 10, d, "ok", 5)]
    df = spark.createDataFrame(rows, "feed string, run_id bigint, run_date date, source_status string, "
                                     "rows_loaded bigint")
    got = {r.run_id: (r.streak, r.verdict, r.exit_code) for r in zero_load_streak(df).collect()}
    assert got == _brute(rows)
    assert len(got) == 10
