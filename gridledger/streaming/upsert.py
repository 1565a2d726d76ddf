"""Latest-value upsert into a deduplicated series-day table.

The table is partitioned by month of period.  A merge reads only the months
the incoming records touch, keeps the winning record per series-day (latest
run, then page, document and record position) and replaces those months.
The merged months are first written whole to a staging folder named after
the batch; a replay after a failure reuses a complete staged copy, so a
failure between the two writes never loses rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.dates import month_of
from gridledger.operators.extractions import UPSERT_COLUMNS, UPSERT_STATE_COLUMNS, latest_values
from gridledger.operators.lineage import record_lineage
from gridledger.sources import fs
from gridledger.sources.stage import balance
from gridledger.sources.tables import replace_partitions
from gridledger.streaming.common import RunStats, batch_tag, run_to_end

UPSERT_SCHEMA = T.StructType([
    T.StructField("period", T.DateType()),
    T.StructField("respondent_code", T.StringType()),
    T.StructField("fuel_type_code", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("fuel_type_name", T.StringType()),
    T.StructField("respondent_name", T.StringType()),
    T.StructField("timezone_description", T.StringType()),
    T.StructField("amount_generated", T.LongType()),
    T.StructField("units", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("doc_index", T.IntegerType()),
    T.StructField("record_index", T.IntegerType()),
    T.StructField("month", T.DateType()),
])


def read_latest(spark: SparkSession, table: str, months: list | None = None,
                state: bool = False) -> DataFrame:
    """The deduplicated table (optionally only some months)."""
    if not fs.exists(spark, table):
        df = spark.createDataFrame([], UPSERT_SCHEMA)
    else:
        df = spark.read.schema(UPSERT_SCHEMA).parquet(table)
    if months is not None:
        df = df.where(F.col("month").isin(months) if months else F.lit(False))
    return df.select(*(UPSERT_STATE_COLUMNS if state else UPSERT_COLUMNS))


def upsert_records(spark: SparkSession, records: DataFrame, table: str, staging: str,
                   tag: str) -> int:
    """Merge typed records (record_lineage columns) into the table; returns the
    number of months replaced.  Records of non-conforming files (no run_ts)
    or with an incomplete key are left out.

    The batch's winners are staged once (so the records are parsed once), the
    touched months are read from them, and the merged months are staged whole
    before they replace the table's months.
    """
    winners = f"{staging}/{tag}/incoming"
    merged_path = f"{staging}/{tag}/merged"
    state = UPSERT_SCHEMA[:-1]
    if not fs.exists(spark, f"{winners}/_SUCCESS"):
        latest_values(records).select(*UPSERT_STATE_COLUMNS).write.mode("overwrite").parquet(winners)
    incoming = spark.read.schema(T.StructType(state)).parquet(winners)
    months = [r[0] for r in incoming.select(month_of(F.col("period"))).distinct().collect()]
    if not months:
        return 0
    if not fs.exists(spark, f"{merged_path}/_SUCCESS"):
        current = read_latest(spark, table, months, state=True)
        merged = latest_values(current.unionByName(incoming))
        merged.withColumn("month", month_of(F.col("period"))).write.mode("overwrite") \
            .parquet(merged_path)
    replace_partitions(spark.read.schema(UPSERT_SCHEMA).parquet(merged_path), table, ("month",))
    return len(months)


def upsert_stage(spark: SparkSession, stage: DataFrame, table: str, staging: str,
                 tag: str | None = None) -> int:
    """Merge every record of a batch of staged files into the table.

    A ``tag`` names the batch, so that a repeated call resumes it; without one
    every call is a batch of its own.
    """
    return upsert_records(spark, record_lineage(stage), table, staging, tag or uuid.uuid4().hex)


def stream_upsert(spark: SparkSession, stage_stream: DataFrame, table: str, work: str) -> RunStats:
    """Keep the deduplicated table current as staged files stream in, in any
    order: a file arriving after a later extraction never replaces it."""
    stats = RunStats()
    checkpoint = f"{work}/checkpoints/upsert"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, checkpoint, epoch_id)
        upsert_stage(spark, balance(batch), table, f"{work}/staging", tag)
        stats.batches += 1
        stats.tags.append(tag)

    writer = stage_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_to_end(writer, stats)
