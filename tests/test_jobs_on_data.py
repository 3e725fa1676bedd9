"""Jobs over the smallest input folder: they run whole and keep their output columns."""

import os

import pytest

from powerpanel.plans import jobs

EXPECTED = {
    "zero_load_streak": ["feed", "run_id", "run_date", "source_status", "rows_loaded", "streak", "verdict",
                         "exit_code"],
    "report_quarantine": ["path", "reason"],
    "history_backfill_load": ["report_date", "state", "energy_met_mu", "energy_shortage_mu", "peak_demand_mw",
                              "peak_met_mw"],
    "daily_series": ["series_key", "day", "value"],
    "fy_peak_ratio": ["state_name", "fin_year", "days_reported", "peak_to_avg_ratio"],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_columns(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == EXPECTED[name]
    df.collect()


def test_history_keeps_one_row_per_key(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = jobs.history_backfill_load(spark, folder)
    assert df.count() == df.select("report_date", "state").distinct().count()
