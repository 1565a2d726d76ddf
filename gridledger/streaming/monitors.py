"""Streaming aggregates that emit updated groups after every micro-batch.

Each query runs in update mode and appends the groups it changed to an
emission table (one ``batch_id`` partition per micro-batch, replay-safe).
The current value of a group is its latest emission.  No watermark is set:
late rows are never dropped, and state holds one entry per group: a month
and series, an hour, or a page with the ten-minute window of its attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.dates import month_of
from gridledger.operators.documents import frame_files
from gridledger.operators.facts import raw_to_facts, record_array
from gridledger.schemas import MONTHLY_KEYS
from gridledger.sources.tables import append_batch, read_batches
from gridledger.streaming.common import RunStats, batch_tag, run_to_end

EPOCH = "epoch"


def _emit(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> RunStats:
    stats = RunStats()

    def write(batch: DataFrame, epoch_id: int) -> None:
        tag = batch_tag(spark, checkpoint, epoch_id)
        append_batch(batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")), out, tag)
        stats.batches += 1
        stats.tags.append(tag)

    writer = (stream.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return run_to_end(writer, stats)


def current_values(spark: SparkSession, out: str, schema: T.StructType,
                   keys: list[str]) -> DataFrame:
    """Latest emission of every group of an emission table."""
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
    rows = read_batches(spark, out, full)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --- monthly totals ---------------------------------------------------------------

MONTHLY_TOTALS_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("fuel_type_code", T.StringType()),
    T.StructField("fuel_type_name", T.StringType()), T.StructField("respondent_code", T.StringType()),
    T.StructField("respondent_name", T.StringType()), T.StructField("units", T.StringType()),
    T.StructField("amount_generated", T.LongType())])


def stream_monthly_totals(spark: SparkSession, raw_stream: DataFrame, out: str,
                          checkpoint: str) -> RunStats:
    """Running monthly totals over raw rows as they arrive."""
    facts = raw_to_facts(raw_stream)
    totals = facts.groupBy(month_of(F.col("period")).alias("month"), *MONTHLY_KEYS[1:]).agg(
        F.sum("amount_generated").alias("amount_generated"))
    return _emit(spark, totals, out, checkpoint)


def monthly_totals(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, out, MONTHLY_TOTALS_SCHEMA, MONTHLY_KEYS)


# --- file arrivals ------------------------------------------------------------------

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("files", T.LongType()), T.StructField("bytes", T.LongType()),
    T.StructField("records", T.LongType())])


def stream_file_arrivals(spark: SparkSession, stage_stream: DataFrame, out: str,
                         checkpoint: str) -> RunStats:
    """Files, bytes and records per hour of modification time, as files land."""
    files = stage_stream.select("path", "modified_at", "content",
                                F.octet_length("content").cast("bigint").alias("_bytes"))
    framed = frame_files(files)
    records = F.aggregate("documents", F.lit(0).cast("bigint"),
                          lambda acc, d: acc + F.coalesce(F.array_size(record_array(d)), F.lit(0)))
    per_file = framed.select("modified_at", "_bytes", records.alias("records"))
    hourly = per_file.groupBy(F.window("modified_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_bytes").alias("bytes"),
        F.sum("records").alias("records"))
    out_df = hourly.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "files", "bytes", "records")
    return _emit(spark, out_df, out, checkpoint)


def file_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, out, ARRIVAL_SCHEMA, ["window_start"])


# --- fetch attempts -------------------------------------------------------------------

PAGE_ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("status_class", T.StringType()),
    T.StructField("request_id", T.LongType()), T.StructField("page_offset", T.LongType()),
    T.StructField("attempts", T.LongType())])
PAGE_ATTEMPTS_KEYS = ["window_start", "status_class", "request_id", "page_offset"]


def status_class(status: Column) -> Column:
    return (F.when(status.isNull(), "connection")
            .when(status < 300, "2xx").when(status < 400, "3xx").when(status < 500, "4xx")
            .otherwise("5xx"))


def stream_attempt_monitor(spark: SparkSession, attempts_stream: DataFrame, out: str,
                           checkpoint: str) -> RunStats:
    """Attempts per ten-minute window, status class and page, so that a busy window is many small groups."""
    rows = attempts_stream.select(
        F.window("attempted_at", "10 minutes").start.alias("window_start"),
        status_class(F.col("http_status")).alias("status_class"),
        "request_id", "page_offset")
    counted = rows.groupBy(*PAGE_ATTEMPTS_KEYS).agg(F.count(F.lit(1)).alias("attempts"))
    return _emit(spark, counted, out, checkpoint)


def attempt_monitor(spark: SparkSession, out: str) -> DataFrame:
    """Attempts and distinct pages per ten-minute window and status class."""
    pages = current_values(spark, out, PAGE_ATTEMPTS_SCHEMA, PAGE_ATTEMPTS_KEYS)
    return pages.groupBy("window_start", "status_class").agg(
        F.sum("attempts").alias("attempts"), F.count(F.lit(1)).alias("pages"))


# DuckDB statement of the attempt monitor's final result (attempt log fetch_attempts).
ATTEMPT_MONITOR_SQL = """
SELECT time_bucket(INTERVAL '10 minutes', attempted_at) AS window_start,
       CASE WHEN http_status IS NULL THEN 'connection' WHEN http_status < 300 THEN '2xx'
            WHEN http_status < 400 THEN '3xx' WHEN http_status < 500 THEN '4xx' ELSE '5xx' END
         AS status_class,
       count(*) AS attempts, count(DISTINCT (request_id, page_offset)) AS pages
FROM fetch_attempts GROUP BY ALL
"""
