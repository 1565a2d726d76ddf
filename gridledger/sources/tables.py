"""Parquet tables: idempotent batch appends, whole and partial replacement.

Append-only tables (raw, facts) are folders partitioned by ``batch_id``; each
write owns exactly one batch id and replaces only that partition, so a
micro-batch replayed after a failure rewrites its own rows instead of adding
them twice, and batch appends and streaming appends can share one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.sources import fs

BATCH_COLUMN = "batch_id"
# Folder of a batch table's commit log; the leading underscore hides it from
# readers of the table itself.
COMMITS = "_commits"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (folder or single file) read as a stream from its start."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_dir(spark, path):
        return reader.option("maxFileAge", "36500d").parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


def _with_partitions(schema: T.StructType, partition_cols: dict[str, T.DataType]) -> T.StructType:
    fields = list(schema.fields) + [T.StructField(c, t) for c, t in partition_cols.items()]
    return T.StructType(fields)


def append_batch(df: DataFrame, path: str, batch_id: str,
                 partition_by: dict[str, object] | None = None, extend: bool = False) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``.

    Rewriting the same batch id replaces that batch only (dynamic partition
    overwrite), which makes replays idempotent.  With ``extend`` the rows join
    those the batch already has: a table that is read as a stream must keep its
    files, because readers take rewritten ones for new rows.  ``partition_by``
    maps extra partition columns to the expressions that fill them (e.g. the
    month).
    """
    partition_by = partition_by or {}
    out = df
    for name, expr in partition_by.items():
        out = out.withColumn(name, expr)
    out = out.withColumn(BATCH_COLUMN, F.lit(batch_id))
    if partition_by:
        # Adaptive execution sizes the files of each partition: small pieces
        # are merged and a hot partition is split, instead of one file per
        # partition value per task.
        out = out.hint("rebalance", *partition_by.keys())
    (out.write.mode("append" if extend else "overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by.keys(), BATCH_COLUMN).parquet(path))
    # The commit log gets the batch id only once its rows are in place.
    spark = df.sparkSession
    (spark.createDataFrame([(batch_id, 1)], f"{BATCH_COLUMN} string, committed int").coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(f"{path}/{COMMITS}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 partition_types: dict[str, T.DataType] | None = None,
                 keep_batch: bool = False, keep_partitions: bool = False) -> DataFrame:
    """Read an append-only batch table; an absent table reads as empty."""
    partition_types = {**(partition_types or {}), BATCH_COLUMN: T.StringType()}
    full = _with_partitions(schema, partition_types)
    if not fs.exists(spark, path):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).parquet(path)
    if keep_partitions:
        return df
    cols = schema.fieldNames() + ([BATCH_COLUMN] if keep_batch else [])
    return df.select(*cols)


def batch_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the set of batches a table holds, from its commit log.

    The log holds one row per committed batch, so the digest is one small
    aggregate (count and an order-free hash sum) whatever the table's size.
    """
    log = f"{path}/{COMMITS}"
    if not fs.exists(spark, log):
        return "0:0"
    row = (spark.read.schema(f"committed int, {BATCH_COLUMN} string").parquet(log)
           .agg(F.count(F.lit(1)), F.sum(F.xxhash64(BATCH_COLUMN).cast("decimal(38,0)"))).first())
    return f"{row[0]}:{row[1]}"


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Create or replace a whole table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; others are kept."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_marker(spark: SparkSession, path: str, value: str) -> None:
    """Store a one-line marker (e.g. which facts a derived table reflects)."""
    spark.createDataFrame([(value,)], "marker string").coalesce(1) \
        .write.mode("overwrite").text(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not fs.exists(spark, path):
        return None
    row = spark.read.text(path).first()
    return row[0] if row else None
