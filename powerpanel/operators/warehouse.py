"""The star schema: state and date dimensions, the daily state fact, upserts and parquet tables.

The fact is stored in months. An upsert rewrites only the months that its new
rows touch, old rows of those months included, and all of them count at once.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from powerpanel import schemas
from powerpanel.functions import calendar
from powerpanel.operators.ordering import global_position
from powerpanel.operators.staging import unmapped_entities
from powerpanel.schemas import MEASURES
from powerpanel.session import checkpoint_root
from powerpanel.sources.versions import StoredTable

log = logging.getLogger(__name__)

FACT_KEY = ["report_date", "state_id"]
MONTH = "report_month"


class UnmappedStatesError(RuntimeError):
    """A strict load found staged names that resolve to no state."""


def empty_dim_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.DIM_STATE)


def build_dim_state(seed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert the state dimension from the seed list.

    Existing names keep their id and take region and territory flag from the
    seed; existing names absent from the seed stay as they are; new names get
    ``max(existing id) + position by seed_pos among the new names``.
    """
    spark = seed.sparkSession
    existing = existing if existing is not None else empty_dim_state(spark)
    seed = seed.select("seed_pos", "state_name", "region_code", "is_ut")
    old = existing.select("state_id", "state_name", F.col("region_code").alias("_old_region"),
                          F.col("is_ut").alias("_old_ut"))
    both = old.join(seed, "state_name", "full")
    kept = both.filter(F.col("state_id").isNotNull()).select(
        F.col("state_id").cast("bigint"), "state_name",
        F.when(F.col("seed_pos").isNotNull(), F.col("region_code")).otherwise(F.col("_old_region")).alias("region_code"),
        F.when(F.col("seed_pos").isNotNull(), F.col("is_ut")).otherwise(F.col("_old_ut")).alias("is_ut"))
    base = existing.agg(F.coalesce(F.max("state_id"), F.lit(0)).cast("bigint").alias("_base"))
    new = global_position(both.filter(F.col("state_id").isNull()).select("seed_pos", "state_name", "region_code",
                                                                         "is_ut"), "seed_pos", "_pos")
    added = (new.join(F.broadcast(base), how="left")
             .select((F.col("_base") + F.col("_pos")).cast("bigint").alias("state_id"), "state_name", "region_code",
                     "is_ut"))
    return kept.unionByName(added)


def build_dim_date(staging: DataFrame, existing: DataFrame | None = None, fy_start_month: int = 4) -> DataFrame:
    """Every day from the earliest to the latest staged date (widened to ``existing``'s bounds), with calendar fields."""
    bounds = staging.select(F.col("report_date").alias("d"))
    if existing is not None:
        bounds = bounds.unionByName(existing.select(F.col("date_id").alias("d")))
    span = bounds.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date_id"))
    return dim_date_fields(days.select("date_id"), fy_start_month)


def dim_date_fields(days: DataFrame, fy_start_month: int = 4) -> DataFrame:
    d = F.col("date_id")
    return days.select(
        d, F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        calendar.day_of_week(d).cast("int").alias("day_of_week"), calendar.is_weekend(d).alias("is_weekend"),
        calendar.fiscal_year(d, fy_start_month).alias("fin_year"), calendar.season(F.month(d)).alias("season"))


def resolve_states(staging: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Staging rows with ``state_id`` by exact name; NULL or unknown names are left out."""
    ids = dim_state.select(F.col("state_name").alias("state"), "state_id")
    return staging.join(F.broadcast(ids), "state").select("report_date", "state_id", *MEASURES)


def check_mapped(staging: DataFrame, seed: DataFrame, strict: bool) -> None:
    """With ``strict``, raise listing the staged names that resolve to no state (the load is then aborted)."""
    if not strict:
        return
    unmapped = unmapped_entities(staging, seed)
    bad = unmapped.limit(50).collect()
    if bad:
        names = ", ".join(repr(r["state"]) for r in bad)
        raise UnmappedStatesError(f"{unmapped.count()} staged names without a state, among them {names}")


def fact_rows(staging: DataFrame, dim_state: DataFrame, loaded_at=None) -> DataFrame:
    """The daily state fact for ``staging``: one row per (report_date, state_id), measures as staged."""
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return resolve_states(staging, dim_state).withColumn("loaded_at", stamp)


def upsert(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``old`` with every key of ``new`` replaced whole by the new row (a NULL overwrites a value)."""
    return old.join(new.select(*key), key, "left_anti").unionByName(new)


def upsert_counts(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """One row: new keys absent from ``old`` (inserted) and present in it (updated). Keys with a NULL are all inserted."""
    whole = F.lit(True)
    for column in key:
        whole = whole & F.col(column).isNotNull()
    tagged = old.select(*key, F.lit(False).alias("_new")).unionByName(new.select(*key, F.lit(True).alias("_new")))
    keys = tagged.groupBy(*key).agg(F.max("_new").alias("_in_new"), (~F.min("_new")).alias("_in_old"))
    known = F.col("_in_old") & whole
    return keys.filter("_in_new").agg(F.count_if(~known).alias("inserted"), F.count_if(known).alias("updated"))


# --- stored tables ---------------------------------------------------------

def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest version of the table at ``path``; no rows if nothing was ever loaded."""
    return StoredTable(spark, path).read(schema)


def read_fact(spark: SparkSession, path: str, schema: StructType = schemas.FACT_STATE_DAILY) -> DataFrame:
    return read_stored(spark, path, schema)


def write_dimension(spark: SparkSession, path: str, schema: StructType, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the dimension at ``path`` by what ``build`` makes of its present rows, and read it back."""
    table = StoredTable(spark, path)
    table.commit(table.write(build(table.read(schema))))
    return table.read(schema)


def upsert_fact_table(spark: SparkSession, path: str, new: DataFrame, schema: StructType = schemas.FACT_STATE_DAILY,
                      key: list[str] = FACT_KEY) -> dict:
    """Upsert ``new`` into the fact at ``path``, rewriting only the months that it touches.

    The new rows are checkpointed so the counts and the rewrite see one set of
    rows. A load that stops on the way leaves the fact as it was. Returns
    inserted and updated key counts.
    """
    new = new.select(*[f.name for f in schema.fields]).checkpoint(eager=True)
    month = F.date_format("report_date", "yyyy-MM")
    months = [row[0] for row in new.select(month).distinct().collect()]
    if not months:
        return {"inserted": 0, "updated": 0}
    table = StoredTable(spark, path)
    touched = table.read(schema, months)
    counts = upsert_counts(touched, new, key).first()
    table.commit(table.write_by(upsert(touched, new, key).withColumn(MONTH, month), MONTH, months))
    return {"inserted": counts["inserted"], "updated": counts["updated"]}


def load_warehouse(spark: SparkSession, root: str, staging: DataFrame, seed: DataFrame, strict: bool = True,
                   since: dt.date | str | None = None, loaded_at=None) -> dict:
    """Load staging into the warehouse at ``root``: dimensions first, then the fact upsert.

    Creates missing tables, aborts before writing when ``strict`` and a staged
    name is unknown, extends ``dim_state`` and ``dim_date`` from the stored
    ones, and upserts ``fact_state_daily``. Returns inserted + updated rows.
    """
    if since is not None:
        staging = staging.filter(F.col("report_date") >= F.lit(str(since)).cast("date"))
    check_mapped(staging, seed, strict)
    checkpoint_root(spark)
    root = root.rstrip("/")
    dim_state = write_dimension(spark, f"{root}/dim_state", schemas.DIM_STATE, lambda stored: build_dim_state(seed, stored))
    write_dimension(spark, f"{root}/dim_date", schemas.DIM_DATE, lambda stored: build_dim_date(staging, stored))
    counts = upsert_fact_table(spark, f"{root}/fact_state_daily", fact_rows(staging, dim_state, loaded_at))
    upserted = counts["inserted"] + counts["updated"]
    log.warning("fact upsert: %s inserted, %s updated", counts["inserted"], counts["updated"])
    return {"upserted": upserted, **counts}
