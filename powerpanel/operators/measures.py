"""Dashboard measures over filter contexts of entity × month, gated by day completeness.

A context is one entity (a region, or a single state) with one calendar
month. Completeness is decided per day over **all** states first, then the
context's rows are aggregated once: fact → per (entity, month), where days are
counted as bits of a number, as an entity can have many rows a day. The trailing
30-day average maps each row to the month contexts whose window covers it, so no
range join is needed. The context grid is generated per entity with
``explode(sequence(...))`` over the calendar's month span, one row per output cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerpanel.functions.numeric import ratio
from powerpanel.operators.quality import MIN_REPORTING, complete_days

ROLLING_DAYS = 30
MEASURE_COLUMNS = ["total_energy_mu", "peak_demand_mw", "energy_yoy_fraction", "shortage_rate_fraction",
                   "peak_to_avg", "rolling_avg_mu"]


def _grouped_daily(fact: DataFrame, entities: DataFrame, columns: list[str], min_reporting: int) -> DataFrame:
    """Per group of ``columns`` and day: gated energy and shortage sums and the ungated peak."""
    gate = complete_days(fact, min_reporting).select("report_date", "is_complete_day")
    rows = fact.join(entities, "state_id").join(gate, "report_date")
    complete = F.col("is_complete_day")
    return rows.groupBy(*columns, "report_date").agg(
        F.sum(F.when(complete, F.col("energy_met_mu"))).alias("_f1"),
        F.sum(F.when(complete, F.col("energy_shortage_mu"))).alias("_s"),
        F.max("peak_demand_mw").alias("_p"))


def measure_grid(fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame, entity: str = "region_code",
                 min_reporting: int = MIN_REPORTING) -> DataFrame:
    """All six measures for every ``entity`` (``region_code`` or ``state_name``) and every calendar month.

    Columns: the entity, ``month`` and the six measure columns of
    ``MEASURE_COLUMNS``, as doubles.
    """
    span = dim_date.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
    gate = complete_days(fact, min_reporting).select("report_date", "is_complete_day")
    rows = fact.join(dim_state.select("state_id", entity), "state_id").join(gate, "report_date").join(F.broadcast(span.select("hi")))
    # A day d counts for the month contexts whose window end e (the month's last
    # calendar day, or the calendar's last day) satisfies 0 <= e - d < 30: at
    # most the day's own month and the next two, as 31 January counts until 1 March.
    rows = rows.select(
        entity, "report_date", "hi", "peak_demand_mw",
        *[F.when(F.col("is_complete_day"), F.col(c)).alias(c) for c in ("energy_met_mu", "energy_shortage_mu")],
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda n: F.add_months(F.trunc("report_date", "month"), n))).alias("month"))
    energy, own = F.col("energy_met_mu"), F.col("month") == F.trunc("report_date", "month")
    rows = rows.withColumn("_lag", F.datediff(F.least(F.last_day("month"), F.col("hi")), F.col("report_date")))
    recent = F.col("_lag").between(0, ROLLING_DAYS - 1) & energy.isNotNull()
    rows = rows.filter(own | recent).select(
        entity, "month", F.when(own, energy).alias("_f1"), F.when(own, F.col("energy_shortage_mu")).alias("_s"),
        F.when(own, F.col("peak_demand_mw")).alias("_p"), F.when(own, F.expr("shiftleft(1L, day(report_date))")).alias("_day"),
        F.when(recent, energy).alias("_recent"), F.when(recent, F.expr("shiftleft(1L, _lag)")).alias("_recent_day"))
    if entity == "state_name":  # too many groups to sum up in one task before the shuffle, and few rows in each
        rows = rows.repartition(entity, "month")
    monthly = rows.groupBy(entity, "month").agg(
        F.sum("_f1").cast("decimal(38,3)").alias("f1"), F.sum("_s").cast("decimal(38,3)").alias("s"), F.max("_p").alias("p"),
        F.bit_count(F.bit_or("_day")).alias("n_days"),
        (F.sum("_recent").cast("decimal(28,3)") / F.bit_count(F.bit_or("_recent_day")).cast("decimal(3,0)")).alias("rolling"))

    months = span.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                              F.expr("INTERVAL 1 MONTH"))).alias("month"))
    keys = dim_state.select(entity).distinct()
    grid = (keys.withColumn("_one", F.lit(1))
            .join(F.broadcast(months.withColumn("_one", F.lit(1))), "_one").drop("_one"))
    # Each month also gives its energy to the same month a year later.
    sums = ["f1", "s", "p", "n_days", "rolling"]
    later = monthly.select(entity, "month", *sums, F.explode(F.array(F.lit(0), F.lit(12))).alias("_later"))
    both = later.groupBy(entity, F.add_months("month", F.col("_later")).alias("month")).agg(
        *[F.max(F.when(F.col("_later") == 0, F.col(c))).alias(c) for c in sums],
        F.max(F.when(F.col("_later") == 12, F.col("f1"))).alias("prior"))
    return grid.join(both, [entity, "month"], "left").select(entity, "month", *_measures())


def _measures() -> list[Column]:
    """The six measures from a context's sums: gated energy f1, shortage s, peak p, n_days, prior energy and rolling mean."""
    f1, s = F.col("f1"), F.col("s")
    mean_mw = f1 * F.lit(1000) / (F.lit(24) * F.col("n_days"))
    return [
        f1.cast("double").alias("total_energy_mu"),
        F.col("p").cast("double").alias("peak_demand_mw"),
        ratio(F.coalesce(f1, F.lit(0)) - F.col("prior"), F.col("prior")).alias("energy_yoy_fraction"),
        ratio(s, F.coalesce(f1, F.lit(0)) + s).alias("shortage_rate_fraction"),
        F.when(f1 != 0, ratio(F.col("p"), mean_mw)).alias("peak_to_avg"),
        F.col("rolling").cast("double").alias("rolling_avg_mu")]


def _contexts(columns: list[str]) -> Column:
    """One struct for each subset of ``columns``: the values of those in it, NULL for the rest, and the subset's number."""
    subsets = range(2 ** len(columns))
    return F.explode(F.array(*[
        F.struct(*[F.when(F.lit(bool(n >> i & 1)), F.col(c)).alias(c) for i, c in enumerate(columns)], F.lit(n).alias("level"))
        for n in subsets]))


def _context_days(dates: DataFrame) -> DataFrame:
    """The days that each date context ``dates`` (d, day) needs: its own, those a year earlier and the last 30."""
    earlier = F.add_months("day", -12)
    # 28 February also stands for a 29 February a year earlier, so a whole month is compared with a whole month.
    leap = F.when(F.date_format("day", "MM-dd") == "02-28", F.last_day(earlier))
    prior = dates.select("d", F.explode(F.array_distinct(F.array(earlier, F.coalesce(leap, earlier)))).alias("day")).distinct()
    last = dates.groupBy("d").agg(F.max("day").alias("last"))
    recent = last.select("d", F.explode(F.sequence(F.date_sub("last", ROLLING_DAYS - 1), "last")).alias("day"))
    return (dates.withColumn("use", F.lit("own")).union(prior.withColumn("use", F.lit("prior")))
            .union(recent.withColumn("use", F.lit("recent"))))


def measure_selection(fact: DataFrame, dim_state: DataFrame, dim_date: DataFrame, state_columns: list[str],
                      date_columns: list[str], states: str = "true", dates: str = "true",
                      min_reporting: int = MIN_REPORTING) -> DataFrame:
    """All six measures for a selection of states and dates, by any of their columns, with all subtotals.

    ``states`` and ``dates`` are SQL conditions on the columns of the two
    dimensions. Each combination of values of ``state_columns`` and of
    ``date_columns`` is a context, and NULL in such a column means all. Which
    days are complete is decided over all states, so no selection changes it.
    A context without fact rows has NULL measures. The year before and the
    trailing 30 days may lie outside the selected dates.
    """
    chosen = dim_state.filter(states)
    daily = _grouped_daily(fact, chosen.select("state_id", *state_columns), state_columns, min_reporting)
    daily = daily.select(_contexts(state_columns).alias("s"), F.col("report_date").alias("day"), "_f1", "_s", "_p")
    daily = daily.groupBy("s", "day").agg(F.sum("_f1").alias("_f1"), F.sum("_s").alias("_s"), F.max("_p").alias("_p"))
    calendar = dim_date.filter(dates).select(_contexts(date_columns).alias("d"), F.col("date_id").alias("day")).distinct()
    rows = daily.join(_context_days(calendar), "day").select("s", "d", "use", "_f1", "_s", "_p")
    # Every state context meets every date context in the result, also where the fact has no rows.
    grid = (chosen.select(_contexts(state_columns).alias("s")).distinct()
            .join(calendar.agg(F.collect_set("d").alias("ds"))).select("s", F.explode("ds").alias("d")))
    own = F.col("use") == "own"
    sums = rows.unionByName(grid, allowMissingColumns=True).groupBy("s", "d").agg(
        F.sum(F.when(own, F.col("_f1"))).alias("f1"), F.sum(F.when(own, F.col("_s"))).alias("_shortage"),
        F.max(F.when(own, F.col("_p"))).alias("p"), F.count_if(own).alias("n_days"),
        F.sum(F.when(F.col("use") == "prior", F.col("_f1"))).alias("prior"),
        F.avg(F.when(F.col("use") == "recent", F.col("_f1"))).alias("rolling"))
    named = [F.col(f"s.{c}").alias(c) for c in state_columns] + [F.col(f"d.{c}").alias(c) for c in date_columns]
    keys = [*state_columns, *date_columns]
    flat = sums.select(*named, "f1", F.col("_shortage").alias("s"), "p", "n_days", "prior", "rolling")
    return flat.select(*keys, *_measures())


def single_measure(grid: DataFrame, entity: str, column: str) -> DataFrame:
    return grid.select(entity, "month", column)


def map_display_name(dim_state: DataFrame, names: DataFrame) -> DataFrame:
    """``display_name``: the mapped short name where ``state_name`` equals a key exactly, else the name itself.

    ``names`` holds ``(state_name, display_name)`` pairs.
    """
    mapping = names.select("state_name", F.col("display_name").alias("_short")).dropDuplicates(["state_name"])
    return (dim_state.select("state_name").join(mapping, "state_name", "left")
            .select("state_name", F.coalesce(F.col("_short"), F.col("state_name")).alias("display_name")))


def prefix_display_names(dim_state: DataFrame, prefix: str) -> DataFrame:
    """A display-name map shortening every name that starts with ``prefix`` to the rest of the name."""
    starts = F.col("state_name").startswith(prefix)
    return dim_state.filter(starts).select("state_name",
                                           F.substr(F.col("state_name"), F.lit(len(prefix) + 1)).alias("display_name"))
