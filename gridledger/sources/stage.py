"""The stage: landed JSON files as rows of (path, modified_at, content).

Two physical forms are supported: a folder of JSON files (one file per
landed page) and a Parquet table with those three columns.  Both feed the
same operators, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.schemas import STAGE_SCHEMA
from gridledger.sources import fs
from gridledger.sources.tables import read_parquet, stream_parquet


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def staged_path(spark: SparkSession, stage_dir: str, path_col: str = "path"):
    """A folder's file as ``stage/<path below the folder>``, so equal names in
    different subfolders stay apart.  File URIs are URL-encoded; decode them,
    keeping a literal '+'."""
    decoded = F.url_decode(F.replace(F.col(path_col), F.lit("+"), F.lit("%2B")))
    root = fs.as_listed(spark, stage_dir)
    return F.concat(F.lit("stage/"), F.substring(decoded, len(root) + 2, 2 ** 31 - 1))


def read_stage_folder(spark: SparkSession, stage_dir: str, glob: str = "*.json") -> DataFrame:
    """Staged JSON files of a folder and its subfolders, whole, with their modification times."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(stage_dir))
    return files.select(staged_path(spark, stage_dir).alias("path"),
                        F.col("modificationTime").alias("modified_at"),
                        F.decode("content", "UTF-8").alias("content"))


def stream_stage_folder(spark: SparkSession, stage_dir: str, glob: str = "*.json",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a stage folder as a stream; no cut-off on file age."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(stage_dir)
    return files.select(staged_path(spark, stage_dir).alias("path"),
                        F.col("modificationTime").alias("modified_at"),
                        F.decode("content", "UTF-8").alias("content"))


def balance(df: DataFrame, name: str = "path", per_core: int = 1) -> DataFrame:
    """Spread a stage scan over the cluster when it yields fewer partitions
    than there are cores (a small table of few row groups).  Parsing is the
    expensive step, so a shuffle of the text pays for itself; a large stage
    already scans in many partitions and is left alone.  Files are dealt out by
    their ``name`` column: dealing them in turn would sort their texts first.
    Partitions of unlike sizes even out only if each core gets several: ask for
    that many ``per_core``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < per_core * cores:
        return df.repartition(4 * cores, name)
    return df


def with_file_name(df: DataFrame) -> DataFrame:
    """Attach each row's source file name (decoded; a literal '+' is kept)."""
    name = F.col("_metadata.file_name")
    return df.withColumn("file_name", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def read_stage_json_lines(spark: SparkSession, stage_dir: str, glob: str = "*.json") -> DataFrame:
    """Line mode: each line of each staged file is one JSON document.

    Spark's JSON reader keeps every document as one variant (``json_data``)
    with its file name.  Use it only for files written one document per
    line: it splits pretty-printed documents, and it does not strip an outer
    array (see ``strip_outer_array``).  Whole-file framing is
    ``read_stage_folder`` plus the document operators.
    """
    docs = (spark.read.option("singleVariantColumn", "json_data")
            .option("pathGlobFilter", glob).json(stage_dir))
    return with_file_name(docs).select("json_data", "file_name")


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """A stage kept as a Parquet table of (path, modified_at, content)."""
    return balance(read_parquet(spark, path, STAGE_SCHEMA))


def stream_stage_table(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stage table read as a stream: each new Parquet file brings new rows."""
    return stream_parquet(spark, path, STAGE_SCHEMA, max_files_per_trigger)


def list_stage(stage: DataFrame) -> DataFrame:
    """What the stage holds: path, size in UTF-8 bytes, modification time."""
    return stage.select("path", F.octet_length("content").cast("bigint").alias("size_bytes"),
                        "modified_at")
