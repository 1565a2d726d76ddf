"""The daily pipeline: stage -> raw -> facts -> monthly, restartable at any point.

* **Load once** (:func:`ingest_new_files`): new staged files are those whose
  name no raw row carries; each becomes one raw row per JSON document.
* **Consume once** (:func:`consume_new_rows`): a stream over the raw table
  flattens and types each raw row into facts exactly once.
* **Refresh** (:func:`refresh`): new facts are appended, then the monthly table
  is rebuilt whenever it does not reflect the current facts, and a marker of
  the facts it reflects is written last.

Every write is one batch of a ``batch_id``-partitioned table.  A micro-batch
replayed after a failure rewrites its own facts; raw rows it wrote stay, since
the consumer may have read them.  So nothing is duplicated.
Existing tables can be adopted as read-only history (``raw_history``,
``fact_history``) without copying them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.dates import month_of
from gridledger.functions.names import stage_name
from gridledger.operators.documents import stage_documents
from gridledger.operators.facts import raw_to_facts
from gridledger.operators.monthly import monthly_generation, sorted_months
from gridledger.schemas import FACT_COLUMNS, FACT_SCHEMA, MONTHLY_COLUMNS, MONTHLY_SCHEMA, RAW_SCHEMA
from gridledger.sources import fs
from gridledger.sources.stage import balance, stream_stage_folder, stream_stage_table
from gridledger.sources.tables import (BATCH_COLUMN, append_batch, batch_fingerprint,
                                       read_batches, read_marker, read_parquet,
                                       replace_partitions, replace_table, write_marker)
from gridledger.streaming.common import RunStats, batch_tag, run_to_end, stream_tables

STATUS_UPDATED = "All tables updated"
_PENDING = "rebuilding"


@dataclass
class PipelineTables:
    """Where the pipeline's tables live.

    ``stage`` is a Parquet table of (path, modified_at, content) or, with
    ``stage_format='files'``, a folder of JSON files.  ``raw``, ``facts`` and
    ``monthly`` are written by the pipeline; ``work`` holds its checkpoints
    and markers.  ``raw_history`` and ``fact_history`` are existing read-only
    tables that count as already loaded raw rows and as facts.
    """
    stage: str
    raw: str
    facts: str
    monthly: str
    work: str
    stage_format: str = "table"
    raw_history: list[str] = field(default_factory=list)
    fact_history: list[str] = field(default_factory=list)
    max_files_per_trigger: int | None = None
    #: Name of the stage's own progress; several stages may feed one raw table.
    source: str = "ingest"

    @property
    def ingest_checkpoint(self) -> str:
        return f"{self.work}/checkpoints/{self.source}"

    @property
    def consume_checkpoint(self) -> str:
        return f"{self.work}/checkpoints/consume"

    @property
    def monthly_marker(self) -> str:
        return f"{self.work}/markers/monthly"


# --- tables ------------------------------------------------------------------

def read_raw(spark: SparkSession, t: PipelineTables) -> DataFrame:
    out = read_batches(spark, t.raw, RAW_SCHEMA)
    for p in t.raw_history:
        out = out.unionByName(read_parquet(spark, p, RAW_SCHEMA))
    return out


def read_facts(spark: SparkSession, t: PipelineTables, months: list | None = None) -> DataFrame:
    """The fact table: the pipeline's appended batches plus any history.

    With ``months`` (NULL allowed), only those months are read: the batches
    are pruned by their ``month`` partition, history by a period range.
    """
    batches = read_batches(spark, t.facts, FACT_SCHEMA, {"month": T.DateType()}, keep_partitions=True)
    if months is not None:
        batches = batches.where(month_filter(F.col("month"), months))
    out = batches.select(*FACT_COLUMNS)
    for p in t.fact_history:
        hist = read_parquet(spark, p, FACT_SCHEMA).select(*FACT_COLUMNS)
        if months is not None:
            dated = [m for m in months if m is not None]
            span = (F.col("period").between(F.lit(min(dated)), F.last_day(F.lit(max(dated))))
                    if dated else F.lit(False))
            hist = hist.where((span | F.col("period").isNull())
                              & month_filter(month_of(F.col("period")), months))
        out = out.unionByName(hist)
    return out


def month_filter(month, months: list):
    dated = [m for m in months if m is not None]
    cond = month.isin(dated) if dated else F.lit(False)
    if None in months:
        cond = cond | month.isNull()
    return cond


def read_monthly(spark: SparkSession, t: PipelineTables) -> DataFrame:
    """The monthly table in its stated order (readers must sort; files do not)."""
    if not fs.exists(spark, t.monthly):
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    df = spark.read.schema(MONTHLY_SCHEMA).parquet(t.monthly).select(*MONTHLY_COLUMNS)
    return df.orderBy(F.asc_nulls_last("month"), F.desc_nulls_first("amount_generated"))


def facts_fingerprint(spark: SparkSession, t: PipelineTables) -> str:
    """Digest of the fact batches and history files; of one size however many there are."""
    parts = [batch_fingerprint(spark, t.facts)]
    for p in t.fact_history:
        files = spark.read.schema(FACT_SCHEMA).parquet(p).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        row = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        parts.append(f"{row[0]}:{row[1]}")
    return "#".join(parts)


# --- load once -----------------------------------------------------------------

def _stage_stream(spark: SparkSession, t: PipelineTables) -> DataFrame:
    if t.stage_format == "files":
        return stream_stage_folder(spark, t.stage, max_files_per_trigger=t.max_files_per_trigger)
    return stream_stage_table(spark, t.stage, t.max_files_per_trigger)


MAX_BROADCAST_NAMES = 500_000
NAME_INDEX = "_names"
NAME_INDEX_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def _name_day(name):
    """Partition key of a file name: its run date, or 'other' for names that
    do not start with one."""
    day = F.substring(name, 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day).otherwise(F.lit("other"))


def new_stage_rows(spark: SparkSession, files: DataFrame, t: PipelineTables,
                   exclude_batch: str | None = None, written: DataFrame | None = None) -> DataFrame:
    """Raw rows of the files whose name no loaded raw row carries.

    Loaded names live in a small index beside the raw table (one row per
    file, partitioned by the run date in the name), so a batch reads only the
    index partitions of the days its names carry.  A replay leaves the batch's
    own id out of the index and passes the names it has ``written`` instead.

    All this is decided on names, which are listed once and kept.  The files' texts are then filtered where they
    are read; only with over ``MAX_BROADCAST_NAMES`` new files do they move for it.
    """
    named = files.select("path", "modified_at", stage_name(F.col("path")).alias("file_name"))
    first = Window.partitionBy("file_name").orderBy("modified_at", "path")
    named = named.groupBy(*named.columns).agg(F.count("*").alias("copies")) \
        .withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n").persist()
    batch_names = named.select("file_name")
    days = [r[0] for r in batch_names.select(_name_day(F.col("file_name"))).distinct().collect()]
    index = read_batches(spark, f"{t.raw}/{NAME_INDEX}", NAME_INDEX_SCHEMA,
                         {"name_day": T.StringType()}, keep_partitions=True)
    index = index.where(F.col("name_day").isin(days) if days else F.lit(False))
    if exclude_batch is not None:
        index = index.where(F.col(BATCH_COLUMN) != exclude_batch)
    loaded = index.select("file_name")
    if written is not None:
        loaded = loaded.unionByName(written)
    for p in t.raw_history:
        loaded = loaded.unionByName(read_parquet(spark, p, RAW_SCHEMA).select("file_name"))
    seen = loaded.join(batch_names, "file_name", "left_semi").distinct()
    fresh = named.join(seen, "file_name", "left_anti").select("path", "modified_at", "copies").persist()
    n, copies = fresh.agg(F.count("*"), F.max("copies")).first()
    names = fresh.drop("copies")
    texts = balance(files).join(F.broadcast(names) if n <= MAX_BROADCAST_NAMES else names, ["path", "modified_at"], "left_semi")
    if (copies or 1) > 1:  # a stage table may repeat rows
        texts = texts.dropDuplicates(["path", "modified_at"])
    return stage_documents(texts, with_text=True).select("json_data", "file_name")


def ingest_new_files(spark: SparkSession, t: PipelineTables) -> RunStats:
    """Append to the raw table, once each, the staged files not loaded before.

    A replayed batch keeps the raw rows it wrote before the stop, which may
    have been consumed since, and adds only files that are missing.  One task
    writes all documents of a file, so a file is there in whole or not at all.
    """
    stats = RunStats()
    checkpoint = t.ingest_checkpoint

    def load(batch: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, checkpoint, epoch_id)

        def written() -> DataFrame:
            return read_batches(spark, t.raw, RAW_SCHEMA, keep_batch=True).where(
                F.col(BATCH_COLUMN) == tag).select("file_name").distinct()

        replayed = fs.exists(spark, f"{t.raw}/{BATCH_COLUMN}={tag}")
        rows = new_stage_rows(spark, batch, t, exclude_batch=tag, written=written() if replayed else None)
        append_batch(rows.withColumn("loaded_at", F.current_timestamp()), t.raw, tag, extend=True)
        append_batch(written(), f"{t.raw}/{NAME_INDEX}", tag, {"name_day": _name_day(F.col("file_name"))})
        stats.batches += 1
        stats.tags.append(tag)

    writer = (_stage_stream(spark, t).writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint))
    return run_to_end(writer, stats)


# --- consume once ----------------------------------------------------------------

def consume_new_rows(spark: SparkSession, t: PipelineTables) -> RunStats:
    """Flatten every raw row not consumed before into facts, exactly once."""
    stats = RunStats()
    checkpoint = t.consume_checkpoint
    raw = stream_tables(spark, t.raw_history, [t.raw], RAW_SCHEMA, t.max_files_per_trigger)

    def append(batch: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, checkpoint, epoch_id)
        # History and new batches come in files of very unlike sizes.
        facts = raw_to_facts(balance(batch, "file_name", per_core=4))
        append_batch(facts, t.facts, tag, {"month": month_of(F.col("period"))})
        stats.batches += 1
        stats.tags.append(tag)

    writer = raw.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return run_to_end(writer, stats)


# --- monthly --------------------------------------------------------------------

def rebuild_monthly_table(spark: SparkSession, t: PipelineTables, force: bool = False) -> bool:
    """Rebuild the monthly table when it lags the facts; True when rebuilt.

    The marker says which facts the table reflects.  It is set to a pending
    value first and to the facts' fingerprint last, so a failure in between
    always leads to a rebuild on the next run.
    """
    current = facts_fingerprint(spark, t)
    if not force and read_marker(spark, t.monthly_marker) == current:
        return False
    write_marker(spark, t.monthly_marker, _PENDING)
    replace_table(sorted_months(monthly_generation(read_facts(spark, t))), t.monthly, partition_by=("month",))
    write_marker(spark, t.monthly_marker, current)
    return True


def refresh(spark: SparkSession, t: PipelineTables) -> str:
    """Append facts of unconsumed raw rows, then bring the monthly table up to date."""
    consume_new_rows(spark, t)
    rebuild_monthly_table(spark, t)
    return STATUS_UPDATED


def run_pipeline(spark: SparkSession, t: PipelineTables, incremental: bool = True) -> str:
    """Daily entry point: load new staged files, consume new raw rows, refresh
    the monthly table, in that order.  Safe to rerun after a stop anywhere.

    With ``incremental`` the monthly table is refreshed by touched months
    whenever its marker shows it reflects the facts as they were before this
    run; the result equals a full rebuild, at the cost of the new months only.
    """
    ingest_new_files(spark, t)
    if incremental:
        refresh_touched_months(spark, t)
        return STATUS_UPDATED
    return refresh(spark, t)


# --- touched months -----------------------------------------------------------------

def touched_months(spark: SparkSession, t: PipelineTables, tags: list[str]) -> list:
    """Months (NULL included) holding facts of the given batches.  At most one
    value per calendar month, so collecting them is bounded."""
    if not tags:
        return []
    facts = read_batches(spark, t.facts, FACT_SCHEMA, {"month": T.DateType()}, keep_batch=True)
    rows = facts.where(F.col(BATCH_COLUMN).isin(tags)).select(
        month_of(F.col("period")).alias("month")).distinct().collect()
    return [r[0] for r in rows]


def refresh_touched_months(spark: SparkSession, t: PipelineTables) -> list:
    """Append new facts, then recompute only the months they touch; the other
    months' rows stay as they are.  Facts are partitioned by month, so only
    the touched partitions are read.

    This is exact only when the monthly table reflected the facts before the
    new ones were appended; otherwise (no table, a stale or pending marker)
    the whole table is rebuilt.  Returns the touched months.
    """
    current = (fs.exists(spark, t.monthly)
               and read_marker(spark, t.monthly_marker) == facts_fingerprint(spark, t))
    consume = consume_new_rows(spark, t)
    months = touched_months(spark, t, consume.tags)
    if not current:
        rebuild_monthly_table(spark, t)
        return months
    if not months:
        return []
    write_marker(spark, t.monthly_marker, _PENDING)
    replace_partitions(sorted_months(monthly_generation(read_facts(spark, t, months))), t.monthly, ("month",))
    write_marker(spark, t.monthly_marker, facts_fingerprint(spark, t))
    return months
