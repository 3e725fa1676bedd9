"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from powerpanel.session import new_run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in shared storage and read back.

    Later stages read files instead of computing the table again, also after
    executors were lost.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
