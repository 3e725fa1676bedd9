"""Global positions without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order_col: str, out: str, buckets: int = 64, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ascending ``order_col`` (numeric), among rows equal in ``within``.

    Rows with the same value stand side by side in any order.

    ``Window.orderBy`` without a partition would move every row into one task.
    Instead rows are cut into value ranges at approximate quantiles (only the
    ``buckets - 1`` cut points reach the driver), numbered within their range
    in parallel, and shifted by the row count of the lower ranges, which is a
    table of at most ``buckets`` rows for each group.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if buckets > 1 else []
    value = F.col(order_col)
    if cuts:
        cut_array = F.array(*[F.lit(c) for c in cuts])
        bucket = F.size(F.filter(cut_array, lambda c: c < value))
    else:
        bucket = F.lit(0)
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(*within, "_bucket").agg(F.count("*").alias("_n"))
    lower = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*within, "_bucket", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_offset"))
    own = Window.partitionBy(*within, "_bucket").orderBy(value)
    return (tagged.join(offsets, [*within, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.row_number().over(own)).cast("bigint"))
            .drop("_bucket", "_offset"))
