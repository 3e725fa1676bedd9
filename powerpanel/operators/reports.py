"""Daily report files: quarantine, state rows, roll-up rows, reconciliation, landing status.

Each landed file is one row (``path, modificationTime, length, content``) as a
``binaryFile`` listing gives it. Parsing is a per-row projection, so it runs
file-parallel without a shuffle; the only shuffles are the small
de-duplications by key at the end.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerpanel.functions import calendar, html
from powerpanel.functions.columns import computed
from powerpanel.functions.text import peak_demand
from powerpanel.operators.names import apply_aliases, is_national_label, is_rollup_label
from powerpanel.schemas import MEASURES

log = logging.getLogger(__name__)

_STAGE_MEASURES = ["energy_met_mu", "energy_shortage_mu", "peak_met_mw", "peak_shortage_mw"]


def system_of(path: Column) -> Column:
    """Reporting system: the path segment after ``landing/psp/``."""
    return F.regexp_extract(path, r"landing/psp/([^/]+)/", 1)


def parse_files(files: DataFrame) -> DataFrame:
    """One row per landed file row with its date, quarantine reason and parsed data rows.

    ``grid`` is the first table as ``array<array<string>>`` and ``header``
    the 1-based position of its header row. ``reason`` names the first
    failed check; it is NULL for a file that parses.
    """
    name = html.file_name(F.col("path"))
    text = html.utf8_text(F.col("content"))
    staged = computed(files.select("path", "modificationTime", "content", name.alias("_name"),
                                   html.report_date_from_name(name).alias("report_date")), _text=text).drop("content")
    staged = computed(staged, _table=html.first_table(F.col("_text")))
    staged = computed(staged, _grid=html.cell_grid(F.col("_table")))
    staged = computed(staged, _hdr=html.header_position(F.col("_grid")))
    reason = (F.when(F.col("report_date").isNull(), "file name does not name a real DD.MM.YY_NLDC_PSP date")
              .when(~F.lower(F.col("_name")).endswith(".xls"), "not an .xls report")
              .when(F.col("_text").isNull(), "content is not valid UTF-8")
              .when(F.col("_table").isNull(), "no <table> in content")
              .when(html.has_nested_table(F.col("_table")), "nested table")
              .when(html.has_merged_cells(F.col("_table")), "merged cells (colspan/rowspan)")
              .when(F.coalesce(F.col("_hdr"), F.lit(0)) == 0, "no header row with a 'state' cell"))
    return staged.select("path", "modificationTime", system_of(F.col("path")).alias("system"), "report_date",
                         reason.alias("reason"), F.col("_grid").alias("grid"), F.col("_hdr").alias("header"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every path that cannot be parsed, once, with the first failed check."""
    return parsed.filter(F.col("reason").isNotNull()).groupBy("path").agg(F.min("reason").alias("reason"))


def data_rows(parsed: DataFrame) -> DataFrame:
    """Data rows of every parsed file: file columns, ``pos``, ``name``, the measures and peak demand."""
    ok = parsed.filter(F.col("reason").isNull())
    rows = html.data_rows(ok, "grid", "header", ["path", "modificationTime", "system", "report_date"])
    return rows.withColumn("peak_demand_mw", peak_demand(F.col("peak_met_mw"), F.col("peak_shortage_mw")))


def _last_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The last row per key by (modificationTime, path, row position), taken whole.

    ``max_by`` is a hash aggregate with map-side partial aggregation, so a key
    with many re-sent copies is combined before the shuffle.
    """
    order = F.struct("modificationTime", "path", "pos")
    value = F.struct(*MEASURES)
    return (rows.groupBy(*keys).agg(F.max_by(value, order).alias("_v"))
            .select(*keys, *[F.col("_v")[m].alias(m) for m in MEASURES]))


def state_rows(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Tidy state-day staging rows from the parsed reports (report aliases applied)."""
    rows = data_rows(parsed).filter(~is_rollup_label(F.col("name"))).withColumnRenamed("name", "state")
    rows = apply_aliases(rows, "state", aliases, "report")
    return _last_per_key(rows, ["report_date", "state"])


def rollup_rows(parsed: DataFrame) -> DataFrame:
    """Region and national roll-up rows, keyed by date, system and the label as spelt."""
    rows = data_rows(parsed).filter(is_rollup_label(F.col("name"))).withColumnRenamed("name", "region")
    return _last_per_key(rows, ["report_date", "system", "region"])


def reconciliation(parsed: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Files whose state rows miss the first national total by more than ``tolerance``.

    The state sum and the total are taken within each file row, before any
    de-duplication across files, in exact decimal arithmetic. A file listed
    twice is one file: its rows are taken once per (path, position). Both
    groupings combine map-side, so little more than one row per table row
    and then one partial row per file and task crosses a shuffle.
    """
    rows = data_rows(parsed).dropDuplicates(["path", "pos"])
    zero = F.lit(0).cast("decimal(28,3)")
    is_state = ~is_rollup_label(F.col("name"))
    national = F.when(is_national_label(F.col("name")), F.struct("pos", "energy_met_mu"))
    per_file = (rows.groupBy("path", "report_date")
                .agg(F.count_if(is_state).alias("_n"),
                     F.sum(F.when(is_state, F.coalesce(F.col("energy_met_mu"), zero))).cast("decimal(28,3)")
                     .alias("state_sum"),
                     F.min(national).alias("_total")))
    per_file = per_file.withColumn("national_total", F.col("_total.energy_met_mu"))
    tol = F.lit(str(tolerance)).cast("decimal(10,6)")
    flagged = per_file.filter((F.col("_n") > 0) & (F.col("national_total") > 0)
                              & (F.abs(F.col("state_sum") - F.col("national_total")) > tol * F.col("national_total")))
    deviation = F.lit(100.0) * (F.col("state_sum") - F.col("national_total")).cast("double") \
        / F.col("national_total").cast("double")
    return (flagged.select("path", "report_date", F.col("state_sum").cast("double").alias("state_sum"),
                           F.col("national_total").cast("double").alias("national_total"),
                           deviation.alias("deviation_pct")))


def parse_counts(parsed: DataFrame) -> DataFrame:
    """Parsed against total distinct files, as one row."""
    per_path = parsed.groupBy("path").agg(F.max(F.col("reason").isNull().cast("int")).alias("ok"))
    return per_path.agg(F.count("*").alias("total_files"), F.coalesce(F.sum("ok"), F.lit(0)).alias("parsed_files"))


def landing_status(files: DataFrame, start: dt.date | str, end: dt.date | str, systems: list[str] | None = None) -> DataFrame:
    """Per system and date in ``[start, end]``: the landed file, ``xls`` preferred over ``pdf``, or missing.

    Only paths and landing times are read. Each system's calendar is generated
    with ``explode(sequence)`` and joined to the candidates on (system, date).
    ``systems`` are by default all those with landed files. There are no rows
    if ``start`` lies after ``end``.
    """
    name = html.file_name(F.col("path"))
    exact = r"^(\d{2})\.(\d{2})\.(\d{2})_NLDC_PSP\.(xls|pdf)$"
    listing = files.select("path", "modificationTime").dropDuplicates(["path"])
    cand = (listing.withColumn("_name", name)
            .filter(F.col("_name").rlike(exact))
            .select(system_of(F.col("path")).alias("system"),
                    html.report_date_from_name(F.col("_name")).alias("report_date"),
                    F.regexp_extract(F.col("_name"), exact, 4).alias("ext"), "path", "modificationTime")
            .filter(F.col("report_date").isNotNull() & (F.col("system") != "")))
    best = (cand.groupBy("system", "report_date")
            .agg(F.min_by(F.struct("ext", "path", "modificationTime"),
                          F.struct(F.when(F.col("ext") == "xls", 0).otherwise(1), "modificationTime", "path"))
                 .alias("_b")))
    if systems is None:
        named = listing.select(system_of(F.col("path")).alias("system")).filter(F.col("system") != "").distinct()
    else:
        named = files.sparkSession.createDataFrame([(name,) for name in dict.fromkeys(systems)], "system string")
    first, last = (F.lit(str(day)).cast("date") for day in (start, end))
    days = named.select("system", F.explode(F.when(first <= last, F.sequence(first, F.greatest(first, last)))).alias("report_date"))
    out = days.join(best, ["system", "report_date"], "left")
    return out.select("system", "report_date", F.coalesce(F.col("_b.ext"), F.lit("missing")).alias("status"),
                      F.col("_b.path").alias("path"), F.col("_b.modificationTime").alias("landed_at"))


def landing_counts(status: DataFrame) -> DataFrame:
    """Landed and missing dates per system."""
    return status.groupBy("system").agg(F.count_if(F.col("status") != "missing").alias("landed_dates"),
                                        F.count_if(F.col("status") == "missing").alias("missing_dates"))


def report_manifest(files: DataFrame, start: dt.date | str, end: dt.date | str, systems: list[str] | None = None) -> DataFrame:
    """The addresses to try for the report of each system and date in ``[start, end]``, in order, and whether to fetch it.

    ``url_path`` lies below the system's own base address. The spreadsheet is
    attempt 1 and the PDF attempt 2. A report is fetched until one of them has
    landed. ``systems`` are by default all those with landed files.
    """
    status = landing_status(files, start, end, systems)
    day = F.col("report_date")

    def address(extension: str) -> Column:
        name = F.concat(F.date_format(day, "dd.MM.yy"), F.lit(f"_NLDC_PSP.{extension}"))
        segments = [F.lit("Daily Report"), F.lit("PSP Report"), calendar.fiscal_year(day), F.date_format(day, "MMMM yyyy"), name]
        # Form encoding writes a space as +, which in a path is a plus sign.
        return F.concat_ws("/", *[F.replace(F.url_encode(segment), F.lit("+"), F.lit("%20")) for segment in segments])

    attempts = F.posexplode(F.array(address("xls"), address("pdf"))).alias("_place", "url_path")
    tried = status.select("system", "report_date", (F.col("status") == "missing").alias("to_fetch"), attempts)
    return tried.select("system", "report_date", (F.col("_place") + 1).alias("attempt"), "url_path", "to_fetch")


def log_batch(parsed: DataFrame, recon: DataFrame, quarantine_path: str, recon_path: str) -> None:
    """Report parsed against total files, and how many files the written quarantine and warning tables list."""
    counts = parse_counts(parsed).first()
    log.warning("reports parsed %s of %s files", counts["parsed_files"], counts["total_files"])
    log.warning("quarantined %s files, listed in %s", quarantine(parsed).count(), quarantine_path)
    log.warning("%s files have state sums off their national total, listed in %s", recon.count(), recon_path)


__all__ = ["parse_files", "data_rows", "quarantine", "state_rows", "rollup_rows", "reconciliation", "parse_counts",
           "landing_status", "landing_counts", "report_manifest", "log_batch"]
