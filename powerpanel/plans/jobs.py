"""Jobs of the panel pipeline, each a function of (spark, input folder) returning a DataFrame.

Every job reads the raw input tables of the folder and derives everything
else with Spark, so its work grows with the inputs. Jobs that write (the
warehouse loads) write under a fresh folder of the session's shared
checkpoint location and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerpanel import schemas
from powerpanel.operators import (analytics, fiscal, followup, history, measures, quality, regression, reports, restated, runs,
                                  scorecard, series, staging, warehouse, weather)
from powerpanel.plans.panel import Panel
from powerpanel.session import materialize, new_run_folder
from powerpanel.sources.csv_files import CSV, CSV_SOURCE, read_history_csv, read_staging_csv, write_staging_csv
from powerpanel.sources.landing import read_landing_tree

log = logging.getLogger(__name__)

# Shortened map labels: names with this prefix are shown without it.
LONG_NAME_PREFIX = "United Districts of "

# Test window of the landed reports, inclusive.
LANDING_START, LANDING_END = "2025-01-01", "2025-06-30"


# --- history feed ----------------------------------------------------------

def history_backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tidy history rows to state staging, log their profile and read them back."""
    p = Panel(spark, folder)
    tidy = materialize(p.history_staging, "state-staging")
    log_profile(tidy, p.history_excluded)
    return tidy


def history_files_load(spark: SparkSession, exports: str, aliases: DataFrame, nonstate: DataFrame, seed: DataFrame) -> DataFrame:
    """Load a new warehouse from the history CSV files at ``exports``, by way of CSV staging, and read its fact back.

    Tidy and excluded rows are written as CSV files that people can open. The
    fact is loaded from the written files, so it holds what they show. CSV is
    slow to read and a file of it is read by one task, so every file is read once.
    """
    run = new_run_folder(spark, "history-files")
    lines = materialize(read_history_csv(spark, exports), "history-lines")
    write_staging_csv(history.history_staging(lines, aliases, nonstate), f"{run}/state_staging")
    history.history_excluded(lines, aliases, nonstate).write.options(**CSV).csv(f"{run}/excluded")
    tidy = materialize(read_staging_csv(spark, f"{run}/state_staging"), "state-staging")
    log_profile(tidy, spark.read.schema(schemas.HISTORY_EXCLUDED).options(**CSV_SOURCE).csv(f"{run}/excluded"))
    warehouse.load_warehouse(spark, f"{run}/warehouse", tidy, seed, strict=False)
    return warehouse.read_fact(spark, f"{run}/warehouse/fact_state_daily").drop("loaded_at")


def log_profile(tidy: DataFrame, excluded: DataFrame) -> None:
    """Log the ingest profile. Of the states only their number is logged."""
    profile = history.ingest_profile(tidy, excluded).drop("states").first().asDict()
    log.warning("history ingest: %s", ", ".join(f"{name} {value}" for name, value in profile.items()))


def history_excluded_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Panel(spark, folder).history_excluded


def ingest_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return history.ingest_profile(p.history_staging, p.history_excluded)


# --- report feed -----------------------------------------------------------

def report_batch_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed files that table report_files lists."""
    p = Panel(spark, folder)
    return parse_report_batch(p.table("report_files"), p.table("name_aliases"))


def report_tree_parse(spark: SparkSession, landing_root: str, aliases: DataFrame, names: str = "*", since: str | None = None) -> DataFrame:
    """Parse the report files below ``landing_root``, whose paths hold landing/psp/<system>/."""
    return parse_report_batch(read_landing_tree(spark, landing_root, names, since), aliases)


def parse_report_batch(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parse ``files`` once; write state and roll-up staging, bad files and totals that don't reconcile."""
    spark = files.sparkSession
    parsed = materialize(reports.parse_files(files), "parsed-reports")
    run = new_run_folder(spark, "report-batch")
    reports.quarantine(parsed).write.parquet(f"{run}/quarantine")
    reports.reconciliation(parsed).write.parquet(f"{run}/reconciliation")
    reports.rollup_rows(parsed).write.parquet(f"{run}/region_staging")
    reports.log_batch(parsed, spark.read.parquet(f"{run}/reconciliation"), f"{run}/quarantine", f"{run}/reconciliation")
    return materialize(reports.state_rows(parsed, aliases), "state-staging")


def report_rollup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Panel(spark, folder).rollup_staging


def report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the files that cannot be parsed with their reasons, and log how many files there are of each kind."""
    outcome = materialize(Panel(spark, folder).report_parsed.select("path", "reason"), "report-outcomes")
    counts = reports.parse_counts(outcome).first()
    log.warning("reports parsed %s of %s files", counts["parsed_files"], counts["total_files"])
    return materialize(reports.quarantine(outcome), "quarantine")


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reconciliation(Panel(spark, folder).report_parsed)


def report_landing_status(spark: SparkSession, folder: str) -> DataFrame:
    """The landed file of each system and date; landed and missing dates by system are written beside it."""
    files = Panel(spark, folder).table("report_files")
    status = materialize(reports.landing_status(files, LANDING_START, LANDING_END), "landing-status")
    path = new_run_folder(spark, "landing-counts")
    reports.landing_counts(status).write.parquet(path)
    log.warning("landed and missing dates by system are in %s", path)
    return status


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses to try for every system's daily report."""
    return reports.report_manifest(Panel(spark, folder).table("report_files"), LANDING_START, LANDING_END)


def state_staging_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both feeds into state staging, and the roll-up rows into region staging, each written anew."""
    p = Panel(spark, folder)
    materialize(staging.merge_staging([p.rollup_staging], staging.REGION_KEY), "region-staging")
    return p.state_staging


def unmapped_entities(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return staging.unmapped_entities(p.state_staging, p.table("state_seed"))


# --- warehouse -------------------------------------------------------------

def dim_state_build(spark: SparkSession, folder: str) -> DataFrame:
    return Panel(spark, folder).dim_state


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    return Panel(spark, folder).dim_date


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the merged staging into a new warehouse (not strict) and read the fact back."""
    p = Panel(spark, folder)
    root = new_run_folder(spark, "warehouse")
    warehouse.load_warehouse(spark, root, p.state_staging, p.table("state_seed"), strict=False)
    return warehouse.read_fact(spark, f"{root}/fact_state_daily")


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the parsed reports into a stored fact loaded from history alone: keys new and replaced, and all rows."""
    p = Panel(spark, folder)
    root = new_run_folder(spark, "warehouse")
    warehouse.load_warehouse(spark, root, materialize(p.history_staging, "state-staging"), p.table("state_seed"), strict=False)
    path = f"{root}/fact_state_daily"
    counts = warehouse.upsert_fact_table(spark, path, warehouse.fact_rows(p.report_staging, p.dim_state))
    return warehouse.read_fact(spark, path).agg(
        *[F.lit(counts[c]).cast("bigint").alias(c) for c in ("inserted", "updated")], F.count("*").alias("total_rows"))


# --- quality ---------------------------------------------------------------

def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return quality.constraint_violations(p.dim_state, p.dim_date, p.fact, p.weather_fact)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return quality.load_summary(p.fact, p.dim_state)


def coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return quality.coverage_audit(p.fact, p.dim_state).orderBy(F.col("pct_missing").desc(), "state_name")


def national_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.national_daily(Panel(spark, folder).fact).orderBy("report_date")


def dashboard_daily(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return quality.dashboard_daily(p.fact, p.dim_state, p.dim_date, p.weather_fact)


def reporting_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reporting_distribution(quality.national_daily(Panel(spark, folder).fact)).orderBy("states_reporting")


# --- analytics -------------------------------------------------------------

def national_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.national_trend(Panel(spark, folder).fact)


def state_ranking(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.state_ranking(p.fact, p.dim_state)


def rolling_peaks(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.rolling_peaks(p.fact, p.dim_state)


def shortage_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.shortage_hotspots(p.fact, p.dim_state)


def weekend_effect(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.weekend_effect(p.fact, p.dim_state, p.dim_date)


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.seasonal_profile(p.fact, p.dim_state, p.dim_date)


def demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.demand_spikes(p.fact, p.dim_state)


def growth_leaders(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.growth_leaders(p.fact, p.dim_state, p.dim_date)


def load_factor(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.load_factor(p.fact, p.dim_state)


def hotspot_persistence(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return analytics.hotspot_persistence(analytics.shortage_hotspots(p.fact, p.dim_state),
                                         analytics.load_factor(p.fact, p.dim_state))


# --- dashboard measures ----------------------------------------------------

def _region_measure(spark: SparkSession, folder: str, column: str) -> DataFrame:
    p = Panel(spark, folder)
    grid = measures.measure_grid(p.fact, p.dim_state, p.dim_date, "region_code")
    return measures.single_measure(grid, "region_code", column)


def measure_total_energy(spark: SparkSession, folder: str) -> DataFrame:
    return _region_measure(spark, folder, "total_energy_mu")


def measure_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _region_measure(spark, folder, "peak_demand_mw")


def measure_energy_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return _region_measure(spark, folder, "energy_yoy_fraction")


def measure_shortage_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _region_measure(spark, folder, "shortage_rate_fraction")


def measure_peak_to_avg(spark: SparkSession, folder: str) -> DataFrame:
    return _region_measure(spark, folder, "peak_to_avg")


def measure_rolling_avg(spark: SparkSession, folder: str) -> DataFrame:
    return _region_measure(spark, folder, "rolling_avg_mu")


def state_month_measures(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return measures.measure_grid(p.fact, p.dim_state, p.dim_date, "state_name")


def measure_selection(spark: SparkSession, folder: str) -> DataFrame:
    """All measures of the states that are no union territories, by region and fiscal year, with subtotals."""
    p = Panel(spark, folder)
    return measures.measure_selection(p.fact, p.dim_state, p.dim_date, ["region_code"], ["fin_year"], states="is_ut = false")


def map_display_name(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return measures.map_display_name(p.dim_state, measures.prefix_display_names(p.dim_state, LONG_NAME_PREFIX))


# --- weather ---------------------------------------------------------------

def weather_flatten(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    parsed = weather.parse_payloads(p.table("weather_payloads"))
    weather.require_usable(parsed)
    return weather.flatten_parsed(parsed, p.table("weather_cities")).drop("fetched_at")


def weather_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return weather.quarantine(weather.parse_payloads(Panel(spark, folder).table("weather_payloads")))


def verify_id_mapping(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return weather.verify_id_mapping(p.table("weather_cities"), p.dim_state)


def weather_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the flattened temperatures (mismatched cities left out) into a new weather fact and read it back."""
    p = Panel(spark, folder)
    root = new_run_folder(spark, "warehouse")
    path = f"{root}/fact_weather_daily"
    rows = p.weather_fact
    counts = warehouse.upsert_fact_table(spark, path, rows, schema=warehouse.schemas.FACT_WEATHER_DAILY)
    log.warning("weather load: %s inserted, %s updated", counts["inserted"], counts["updated"])
    return warehouse.read_fact(spark, path, warehouse.schemas.FACT_WEATHER_DAILY)


def weather_demand_join(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return weather.weather_demand_join(p.fact, p.weather_fact, p.dim_state)


def cooling_regression(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return regression.cooling_regression(weather.weather_demand_join(p.fact, p.weather_fact, p.dim_state))


# --- daily series ----------------------------------------------------------

def _national_series(p: Panel) -> DataFrame:
    return series.national_regional_series(p.fact, p.dim_state)


def _filled(p: Panel) -> DataFrame:
    return series.interpolate_gaps(_national_series(p))


def _split(p: Panel) -> DataFrame:
    return series.holdout_split(_filled(p).drop("filled"))


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return _national_series(Panel(spark, folder))


def interpolate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _filled(Panel(spark, folder))


def stl_decompose(spark: SparkSession, folder: str) -> DataFrame:
    return series.stl_decompose(_filled(Panel(spark, folder)))


def trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    return series.trend_slope(series.stl_decompose(_filled(Panel(spark, folder))))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return series.weekday_profile(series.stl_decompose(_filled(Panel(spark, folder))))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split(Panel(spark, folder))


def sarima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return series.sarima_forecast(_split(Panel(spark, folder)))


def forecast_mape(spark: SparkSession, folder: str) -> DataFrame:
    split = _split(Panel(spark, folder))
    return series.forecast_mape(split, series.sarima_forecast(split))


def worst_day_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    split = _split(p)
    return series.worst_day_drilldown(split, series.sarima_forecast(split), p.fact, p.dim_state)


def next_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """National and regional energy of the thirty days after the data ends, from days with enough reporting states."""
    p = Panel(spark, folder)
    known = series.national_regional_series(p.fact, p.dim_state, min_reporting=quality.MIN_REPORTING)
    return series.forecast_ahead(series.interpolate_gaps(known))


def state_trend_slopes(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    filled = series.interpolate_gaps(series.state_series(p.fact, p.dim_state))
    return series.trend_slope(series.stl_decompose(filled))


def state_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    split = series.holdout_split(series.interpolate_gaps(series.state_series(p.fact, p.dim_state)).drop("filled"))
    return series.forecast_mape(split, series.sarima_forecast(split))


# --- fiscal-year peak ratios -----------------------------------------------

def _ratios(p: Panel) -> DataFrame:
    return fiscal.fy_peak_ratio(p.fact, p.dim_state, p.dim_date)


def _diffs(p: Panel) -> DataFrame:
    return fiscal.paired_fy_diffs(_ratios(p))


def fy_peak_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _ratios(Panel(spark, folder)).drop("region_code")


def paired_fy_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return _diffs(Panel(spark, folder)).drop("region_code")


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    return fiscal.qq_points(_diffs(Panel(spark, folder)))


def shapiro_normality(spark: SparkSession, folder: str) -> DataFrame:
    return fiscal.shapiro_normality(_diffs(Panel(spark, folder)))


def paired_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return fiscal.paired_t_test(_diffs(Panel(spark, folder)))


def wilcoxon_test(spark: SparkSession, folder: str) -> DataFrame:
    return fiscal.wilcoxon_test(_diffs(Panel(spark, folder)))


def paired_test_decision(spark: SparkSession, folder: str) -> DataFrame:
    return fiscal.paired_test_decision(_diffs(Panel(spark, folder)))


def fy_ratio_shift_test(spark: SparkSession, folder: str) -> DataFrame:
    return fiscal.fy_ratio_shift_test(_diffs(Panel(spark, folder)))


# --- run log ---------------------------------------------------------------

def zero_load_streak(spark: SparkSession, folder: str) -> DataFrame:
    return runs.zero_load_streak(Panel(spark, folder).table("feed_runs"))


def load_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the load runs; landed files without a run, and runs missing from the log, are written beside it."""
    p = Panel(spark, folder)
    parsed = materialize(p.report_parsed, "parsed-reports")
    runs_logged, run_files = p.table("feed_runs"), p.table("run_files")
    out = new_run_folder(spark, "run-audit")
    parsed.select("path").distinct().join(run_files, "path", "left_anti").write.parquet(f"{out}/files_without_run")
    run_files.select("run_id").distinct().join(runs_logged, "run_id", "left_anti").write.parquet(f"{out}/unlogged_runs")
    log.warning("landed files without a run and runs missing from the log are in %s", out)
    return followup.load_run_audit(runs_logged, run_files, parsed, p.table("name_aliases"))


# --- after a load ----------------------------------------------------------

def feed_agreement(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return followup.feed_agreement(materialize(p.history_staging, "history-staging"),
                                   materialize(p.report_staging, "report-staging"))


def restated_values(spark: SparkSession, folder: str) -> DataFrame:
    """State-days whose published energy was changed later, by either feed."""
    p = Panel(spark, folder)
    aliases = p.table("name_aliases")
    published = restated.history_versions(p.table("history_rows"), aliases, p.table("nonstate_entities"))
    return restated.restated_values(published.unionByName(restated.report_versions(p.report_parsed, aliases)))


def state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures of every state."""
    p = Panel(spark, folder)
    pairs = weather.weather_demand_join(p.fact, p.weather_fact, p.dim_state)
    return scorecard.state_scorecard(p.fact, p.dim_state, p.dim_date, regression.cooling_regression(pairs))


def data_gap_periods(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return followup.data_gap_periods(p.fact, p.dim_state)


def spike_heat_link(spark: SparkSession, folder: str) -> DataFrame:
    p = Panel(spark, folder)
    return followup.spike_heat_link(p.fact, materialize(p.weather_fact, "weather"), p.dim_state)
