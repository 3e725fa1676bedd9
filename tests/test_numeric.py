"""Fractions keep full precision, and percentages are rounded once."""

from pyspark.sql import functions as F

from powerpanel.functions.numeric import ratio, rounded_percent


def test_percent_is_rounded_once_and_ratio_is_not_cut(spark):
    rows = [("99.999", "2000000"), ("100", "2000000"), ("-100", "2000000"), ("1", "0"), (None, "1"), ("0.817", "999.897")]
    df = spark.createDataFrame(rows, "a string, b string").select(*[F.col(c).cast("decimal(18,3)").alias(c) for c in "ab"])
    got = df.select(rounded_percent(F.col("a"), F.col("b")), ratio(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [0.0, 0.01, -0.01, None, None, 0.08]
    assert abs(got[5][1] - 0.817 / 999.897) < 1e-15
