"""Cut a corpus into shards that all hold the same mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked.  A row's
fractional rank is its place within its source, between 0 and 1.  Sorting all
rows by it interleaves the sources in proportion, so that equal cuts give
every shard the mixture of the whole.  Row counts differ by one at most.

Null texts, null sources and repeated rows are ordinary rows.  An empty table
gives an empty result.  Further columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.common import digest, ranked
from gridledger.session import table_path

SHARDS = 40


def interleave(rows: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """Add ``shard`` and ``slot`` (the place within the shard, from 0) to every row.

    Columns of these names in the input are replaced.
    """
    rows = rows.drop("shard", "slot")
    shuffled = rows.select(F.struct("*").alias("row"), "source",
                           digest(F.lit(seed), *[F.col(c) for c in rows.columns]).alias("shuffle"))
    within = ranked(shuffled, ["source"], ["shuffle"], "rank", "of")
    # Each source starts at its own offset; equally large ones would else arrive in bursts.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1009)) / 1009
    place = within.select("row", "shuffle", ((F.col("rank") + offset) / F.col("of")).alias("place"))
    spread = ranked(place, [], ["place", "shuffle"], "position", "of")
    shard = F.expr(f"position * {shards} div of")
    first = F.expr(f"(shard * of + {shards - 1}) div {shards}")
    return (spread.withColumn("shard", shard.cast("int"))
            .select("row.*", "shard", (F.col("position") - first).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """``interleave`` for wide rows: only row fingerprints are ranked, texts move once.

    Rows equal in every column share a fingerprint; they are interchangeable,
    so one of them is joined to each of their places.
    """
    docs = docs.drop("shard", "slot")
    keyed = docs.select(F.struct("*").alias("row"), "source",
                        digest(*[F.col(c) for c in docs.columns]).alias("row_key"))
    places = interleave(keyed.select("row_key", "source"), shards, seed).drop("source")
    return (keyed.select("row_key", "row").dropDuplicates(["row_key"])
            .join(places, "row_key").select("row.*", "shard", "slot"))


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
