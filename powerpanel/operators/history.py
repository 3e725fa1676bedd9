"""History CSV lines to tidy state-day staging rows, excluded rows and an ingest profile.

Each input row is one CSV line with every cell as text (``schemas.HISTORY_ROWS``).
Parsing is a narrow projection; the only shuffle deals the lines out by date and
state for the final one-row-per-key aggregation. Most lines have a key of their
own, so combining them before the shuffle would save little and fill a task's
memory with all keys that it reads. More lines go to more tasks, whatever the
session's shuffles use. A re-sent state spreads over its days.
Copies of a line are equal, so they need no step of their own. Lines are ordered
by one number, so that this is a hash aggregation without a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerpanel.functions.text import peak_demand, strip_edges, to_measure
from powerpanel.operators.names import apply_aliases
from powerpanel.operators.staging import STATE_KEY, last_row_per_key
from powerpanel.schemas import MEASURES

STRICT_DATE = r"^\d{4}-\d{2}-\d{2}\z"
LINES_PER_TASK = 500_000  # about 150 MB as hash tables
AFTER_ALL_LINES = (1 << 63) - 1  # an order above that of any line


def parse_date_strict(text):
    """``yyyy-MM-dd`` text to a date; anything else, including impossible days, is NULL.

    A cast reads such text several times faster than a date pattern does.
    """
    return F.when(text.rlike(STRICT_DATE), text.try_cast("date"))


def parse_lines(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every line, typed: date (NULL when unparsable), normalized state and the four measures."""
    typed = lines.select(
        "source_file", "line_no",
        parse_date_strict(F.col("date_str")).alias("report_date"),
        strip_edges(F.col("state")).alias("state"),
        to_measure(F.col("energy_met")).alias("energy_met_mu"),
        to_measure(F.col("energy_shortage")).alias("energy_shortage_mu"),
        to_measure(F.col("max_demand_met")).alias("peak_met_mw"),
        to_measure(F.col("shortage_during_peak")).alias("_peak_shortage"))
    typed = typed.withColumn("peak_demand_mw", peak_demand(F.col("peak_met_mw"), F.col("_peak_shortage")))
    return apply_aliases(typed.drop("_peak_shortage"), "state", aliases, "history")


def _nonstate_names(nonstate: DataFrame) -> DataFrame:
    return nonstate.select(F.col("entity_name").alias("state")).distinct()


def with_line_order(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Adds ``_order``, which ascends by source_file and then line_no, for up to 8 million files of a trillion lines.

    The files are numbered by a sort of their names alone. This list goes to every task, as one file can hold most lines,
    and a shuffle by file would put them all in one task.
    """
    files = source.select("source_file").distinct()
    files = files.withColumn("_file", F.row_number().over(Window.orderBy("source_file")).cast("long"))
    return rows.join(F.broadcast(files), "source_file").withColumn("_order", F.col("_file") * (1 << 40) + F.col("line_no"))


def tidy_lines(lines: DataFrame, aliases: DataFrame, nonstate: DataFrame) -> DataFrame:
    """Lines of states with a date, each with its ``_order``."""
    parsed = parse_lines(lines, aliases).filter(F.col("report_date").isNotNull())
    kept = parsed.join(_nonstate_names(nonstate), "state", "left_anti")
    return with_line_order(kept, lines).select(*STATE_KEY, *MEASURES, "_order")


def dealt_by_key(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows``, made from ``lines``, dealt out by date and state to so many tasks that none has to spill its hash table."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = lines.count() // LINES_PER_TASK + 1
    return rows.repartition(needed, *STATE_KEY) if needed > usual else rows.repartition(*STATE_KEY)


def history_staging(lines: DataFrame, aliases: DataFrame, nonstate: DataFrame) -> DataFrame:
    """Tidy ``(report_date, state)`` rows; unparsable dates rejected, non-state entities set aside."""
    return last_row_per_key(dealt_by_key(tidy_lines(lines, aliases, nonstate), lines), STATE_KEY, "_order")


def staging_with_reports(lines: DataFrame, aliases: DataFrame, nonstate: DataFrame, reported: DataFrame) -> DataFrame:
    """The history's tidy rows merged with the staging rows ``reported``, which win whole.

    Lines and reported rows are aggregated together, so each line is put into a hash table once and not for each feed.
    """
    reported = reported.select(*STATE_KEY, *MEASURES, F.lit(AFTER_ALL_LINES).alias("_order"))
    both = tidy_lines(lines, aliases, nonstate).unionByName(reported)
    return last_row_per_key(dealt_by_key(both, lines), STATE_KEY, "_order")


def history_excluded(lines: DataFrame, aliases: DataFrame, nonstate: DataFrame) -> DataFrame:
    """Lines of non-state entities, once per (file, line), dates parsed or NULL."""
    parsed = parse_lines(lines, aliases)
    return (parsed.join(_nonstate_names(nonstate), "state", "left_semi")
            .select("source_file", "line_no", "report_date", "state", "energy_met_mu")
            .dropDuplicates(["source_file", "line_no"]))


def ingest_profile(tidy: DataFrame, excluded: DataFrame) -> DataFrame:
    """One row: size, date range, states, NULL counts of the tidy rows, and the excluded rows and names.

    Both sides are single global aggregates (partial per task, one final
    row), joined as two one-row frames; the state lists are distinct names,
    which are dimension-sized.
    Over an empty input the counts are 0, the dates NULL and the lists empty.
    """
    t = tidy.agg(
        F.count("*").alias("rows"), F.min("report_date").alias("min_date"), F.max("report_date").alias("max_date"),
        F.count_distinct("state").alias("n_states"),
        F.sort_array(F.collect_set("state")).alias("states"),
        F.count_if(F.col("energy_met_mu").isNull()).alias("null_energy_met"),
        F.count_if(F.col("energy_shortage_mu").isNull()).alias("null_energy_shortage"),
        F.count_if(F.col("peak_demand_mw").isNull()).alias("null_peak_demand"),
        F.count_if(F.col("peak_met_mw").isNull()).alias("null_peak_met"))
    e = excluded.agg(F.count("*").alias("excluded_rows"),
                     F.sort_array(F.collect_set("state")).alias("excluded_names"))
    return t.withColumn("_one", F.lit(1)).join(e.withColumn("_one", F.lit(1)), "_one").select(
        "rows", "min_date", "max_date", F.col("n_states").cast("bigint").alias("n_states"), "states",
        *[F.col(c).cast("bigint").alias(c) for c in ["null_energy_met", "null_energy_shortage", "null_peak_demand",
                                                       "null_peak_met"]],
        "excluded_rows", "excluded_names")
