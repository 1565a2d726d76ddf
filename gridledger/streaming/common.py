"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridledger.sources import fs
from gridledger.sources.tables import BATCH_COLUMN, stream_parquet

_STREAM_IDS: dict[str, str] = {}


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id a checkpoint gives its query; it survives restarts of that query."""
    if checkpoint not in _STREAM_IDS:
        text = "".join(r[0] for r in spark.read.text(f"{checkpoint}/metadata").collect())
        _STREAM_IDS[checkpoint] = json.loads(text)["id"]
    return _STREAM_IDS[checkpoint]


def batch_tag(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    """Batch id of one micro-batch: stable when the batch is replayed, unique
    across queries and across checkpoints."""
    return f"{stream_id(spark, checkpoint)[:8]}-{epoch_id:012d}"


@dataclass
class RunStats:
    """What one run of a streaming job did."""
    batches: int = 0
    input_rows: int = 0
    tags: list[str] = field(default_factory=list)


#: Tasks that look up the files of a micro-batch.  By default, every file of a folder gets a task of its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_to_end(writer, stats: RunStats) -> RunStats:
    """Start a stream with the available-now trigger and wait until it has
    processed everything present at its start."""
    spark = writer._spark
    before = spark.conf.get(LISTING_TASKS)
    # The stream's sources read the session's settings with every batch.
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
    for progress in query.recentProgress:
        stats.input_rows += int(progress.get("numInputRows", 0) if isinstance(progress, dict)
                                else progress.numInputRows)
    return stats


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty batch table so a stream can watch it from the start."""
    if not fs.exists(spark, path):
        empty = spark.createDataFrame([], T.StructType(list(schema.fields) + [
            T.StructField(BATCH_COLUMN, T.StringType())]))
        empty.write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)


def stream_tables(spark: SparkSession, history: list[str], batch_tables: list[str],
                  schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read-only history tables and batch tables read as one stream; each
    source keeps its own offsets in the query's checkpoint."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.StringType())])
    cols = schema.fieldNames()
    streams = [stream_parquet(spark, p, schema, max_files_per_trigger).select(*cols) for p in history]
    for p in batch_tables:
        ensure_table(spark, p, schema)
        streams.append(stream_parquet(spark, p, with_batch, max_files_per_trigger).select(*cols))
    return reduce(lambda a, b: a.unionByName(b), streams)
