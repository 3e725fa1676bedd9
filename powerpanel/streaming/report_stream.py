"""Daily entry point: newly landed report files as a restartable Structured Streaming job.

New files arrive as rows of path, landing time and content, for example from a
landing tree. Each micro-batch runs the batch operators (quarantine, parse,
reconcile, stage, extend the dimensions, upsert the fact) through
``foreachBatch``.

Staging is a table of changes: a batch adds its own rows as a part, and the
newest part with a key has its row. Ten parts of like size become one larger
part, so a row is written again only a few times, however long the stream runs.
The fact is rewritten in the months that a batch touches.

A batch may stop anywhere and run again. Its parts have its batch id as name and
count from one moment to the next, and its other rows go to the batch's own
folders. The run-log row is written last; a batch whose row exists is skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from powerpanel import schemas
from powerpanel.operators import reports, staging, warehouse
from powerpanel.session import checkpoint_root
from powerpanel.sources.versions import StoredTable

log = logging.getLogger(__name__)

HISTORY = -1  # the batch id of the history that a stream starts from
# Files that land late keep old modification times; none is too old to load.
MAX_FILE_AGE = "36500d"
FILES_PER_BATCH = 50
PARTS_TO_MERGE = 10


def _applied(spark: SparkSession, root: str, batch_id: int) -> bool:
    return bool(StoredTable(spark, f"{root}/run_log/{batch_id}").parts)


def initialize(spark: SparkSession, root: str, history_staging: DataFrame, seed: DataFrame) -> None:
    """Load the history staging into the warehouse once, as the oldest part of staging.

    Safe to repeat: the run-log row is written last, so an interrupted setup runs again whole.
    """
    root = root.rstrip("/")
    if _applied(spark, root, HISTORY):
        return
    add_changes(StoredTable(spark, f"{root}/state_staging"), history_staging, staging.STATE_KEY, HISTORY)
    warehouse.load_warehouse(spark, root, read_staging(spark, root), seed, strict=False)
    _write_run_log(spark, root, HISTORY, files=0, parsed=0, quarantined=0, state_rows=None)


def _write_run_log(spark: SparkSession, root: str, batch_id: int, files: int, parsed: int, quarantined: int,
                   state_rows: int | None) -> None:
    row = spark.createDataFrame([(batch_id, files, parsed, quarantined, state_rows)],
                                "batch_id bigint, files bigint, parsed bigint, quarantined bigint, state_rows bigint")
    own = StoredTable(spark, f"{root}/run_log/{batch_id}")  # so that a row costs the same however many there are
    own.commit(own.write(row.withColumn("finished_at", F.current_timestamp())))


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row for each batch that was applied, and -1 for the history."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/run_log/*/data/*")
    return rows.groupBy("batch_id").agg(*[F.max_by(c, "finished_at").alias(c) for c in rows.columns if c != "batch_id"])


def _part(name: str) -> tuple[int, int]:
    """The last batch of a part of changes, and how often its rows were merged."""
    batch_id, merges = name.split("_")
    return int(batch_id), int(merges)


def changes(table: StoredTable, key: list[str], names: list[str] | None = None) -> DataFrame:
    """The newest row of each key in the parts ``names``, or in all."""
    parts = sorted(names or table.parts, key=_part)
    if len(parts) == 1:  # a part has each key once
        return table.read(_staging_schema(key), parts)
    return staging.merge_staging([table.read(_staging_schema(key), [name]) for name in parts] or [table.read(_staging_schema(key))], key)


def _staging_schema(key: list[str]) -> StructType:
    return schemas.STATE_STAGING if key == staging.STATE_KEY else schemas.REGION_STAGING


def add_changes(table: StoredTable, rows: DataFrame, key: list[str], batch_id: int) -> None:
    """Add the rows of a batch as a part. The history is never merged, as it is larger than all that follows."""
    table.commit(table.write(rows, f"{batch_id}_0"))
    merges = 0
    while len(alike := [name for name in table.parts if _part(name)[1] == merges and _part(name)[0] != HISTORY]) >= PARTS_TO_MERGE:
        newest = max(_part(name)[0] for name in alike)
        table.commit(table.write(changes(table, key, alike), f"{newest}_{merges + 1}"), drop=alike)
        merges += 1


def read_staging(spark: SparkSession, root: str, table: str = "state_staging") -> DataFrame:
    """Table state_staging or region_staging as the stream has left it."""
    key = staging.STATE_KEY if table == "state_staging" else staging.REGION_KEY
    return changes(StoredTable(spark, f"{root.rstrip('/')}/{table}"), key)


def process_batch(spark: SparkSession, root: str, files: DataFrame, batch_id: int, aliases: DataFrame,
                  seed: DataFrame) -> None:
    """Apply one micro-batch of landed files to the warehouse at ``root`` (skipped if already applied)."""
    root = root.rstrip("/")
    if _applied(spark, root, batch_id):
        log.warning("batch %s already applied; skipped", batch_id)
        return
    files = files.select("path", "modificationTime", "length", "content").dropDuplicates(["path"])
    parsed = reports.parse_files(files).checkpoint(eager=True)
    counts = reports.parse_counts(parsed).first()
    quarantined = reports.quarantine(parsed)
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
    recon = reports.reconciliation(parsed)
    recon.write.mode("overwrite").parquet(f"{root}/reconciliation/batch_id={batch_id}")
    recon_path = f"{root}/reconciliation/batch_id={batch_id}"
    reports.log_batch(parsed, spark.read.parquet(recon_path), f"{root}/quarantine/batch_id={batch_id}", recon_path)

    new_states = reports.state_rows(parsed, aliases).checkpoint(eager=True)
    add_changes(StoredTable(spark, f"{root}/state_staging"), new_states, staging.STATE_KEY, batch_id)
    add_changes(StoredTable(spark, f"{root}/region_staging"), reports.rollup_rows(parsed), staging.REGION_KEY, batch_id)

    unmapped = f"{root}/unmapped/batch_id={batch_id}"
    staging.unmapped_entities(new_states, seed).write.mode("overwrite").parquet(unmapped)
    log.warning("%s names without a state, listed in %s", spark.read.parquet(unmapped).count(), unmapped)
    warehouse.load_warehouse(spark, root, new_states, seed, strict=False)
    _write_run_log(spark, root, batch_id, files=counts["total_files"], parsed=counts["parsed_files"],
                   quarantined=counts["total_files"] - counts["parsed_files"], state_rows=new_states.count())


def landing_stream(spark: SparkSession, landing_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Files as they land below ``landing_root``, oldest first, each path once."""
    return (spark.readStream.format("binaryFile").schema(schemas.LANDED_FILES)
            .options(recursiveFileLookup="true", maxFilesPerTrigger=files_per_batch, latestFirst="false", maxFileAge=MAX_FILE_AGE)
            .load(landing_root))


def start_report_stream(files: DataFrame, root: str, aliases: DataFrame, seed: DataFrame, available_now: bool = True,
                        checkpoint: str | None = None) -> StreamingQuery:
    """Start the stream of landed ``files`` into the warehouse at ``root``.

    Progress is kept in ``checkpoint`` (default ``<root>/_stream``); starting
    again with the same folders resumes after the last finished batch. With
    ``available_now`` the query processes what has landed and stops, which
    suits a daily scheduled run; otherwise it keeps polling.
    """
    spark, root = files.sparkSession, root.rstrip("/")
    checkpoint_root(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, root, batch, batch_id, aliases, seed)

    writer = (files.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint or f"{root}/_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.read_fact(spark, f"{root.rstrip('/')}/fact_state_daily", schemas.FACT_STATE_DAILY)
