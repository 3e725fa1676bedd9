"""Verdicts on the daily load runs of each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zero_load_streak(runs: DataFrame) -> DataFrame:
    """Judge each run in run_id order per feed: warn on a first zero-row load, fail on repeats.

    A run logged twice counts once. An outage leaves the streak as it was; a
    positive load resets it. The streak is the number of zero loads since the
    last positive load, so it is a running count within the segment that
    each positive load opens: two running sums over one sort per feed, no
    row-by-row state.
    """
    runs = runs.dropDuplicates(["run_id"])
    outage = F.col("source_status") == "outage"
    loaded = F.coalesce(F.col("rows_loaded"), F.lit(0))
    zero = (~outage & (loaded == 0)).cast("bigint")
    positive = (~outage & (loaded > 0)).cast("bigint")
    upto = Window.partitionBy("feed").orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = runs.withColumn("_zero", zero).withColumn("_segment", F.sum(positive).over(upto))
    in_segment = (Window.partitionBy("feed", "_segment").orderBy("run_id")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    streak = F.sum("_zero").over(in_segment).cast("bigint")
    verdict = (F.when(outage, "outage").when(F.col("_zero") == 0, "ok")
               .when(F.col("streak") == 1, "warn").otherwise("fail"))
    out = marked.withColumn("streak", streak).withColumn("verdict", verdict)
    return out.select("feed", "run_id", "run_date", "source_status", "rows_loaded", "streak", "verdict",
                      F.when(F.col("verdict") == "fail", 1).otherwise(0).cast("int").alias("exit_code"))
