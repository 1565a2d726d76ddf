"""Remove lines that an earlier document already holds, with levelled sorted runs.

The lines seen so far live in sorted runs: tables of line fingerprints with
the document that owns each line.  A new batch of lines is anti-joined to the
runs; what is left becomes a run of its own on level 0.  When a level holds
``FANOUT`` runs they are merged into one run of the next level, so the number
of runs grows with the logarithm of the number of batches.  Runs are bucketed
by fingerprint, with one sorted file a bucket and as many buckets as the session
has shuffle partitions, so a batch is compared with history without moving it.

A line's key is the line without white space at both ends, with A-Z in lower
case.  Keys under ``MIN_CHARS`` characters are never removed.  A line stays in
the first document that holds it, with all its repeats there, and goes from
every other one.  Null and empty texts are one empty line.  Rows that repeat a
``doc_id`` count as one document.  A null ``doc_id`` comes after all others.
Further columns pass through.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.common import ascii_lower, digest, let, stored
from gridledger.session import fresh_dir, table_path

MIN_CHARS = 10
FANOUT = 3
BATCHES = 4
LAST_DOC = (1 << 63) - 1


class LineRuns:
    """Fingerprints of all lines seen so far, in levelled sorted runs."""

    def __init__(self, spark: SparkSession, buckets: int | None = None, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.folders: dict[str, str] = {}

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.folders[name] = fresh_dir(self.spark, "line-run")
        (rows.repartition(self.buckets, "a").write.bucketBy(self.buckets, "a").sortBy("a", "b")
         .option("path", self.folders[name]).saveAsTable(name))
        return name

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of ``(a, b, owner)``; keys that a run holds keep their owner."""
        new = lines.groupBy("a", "b").agg(F.min("owner").alias("owner"))
        for run in self.runs():
            new = new.join(run, ["a", "b"], "left_anti")
        self.levels[0].append(self._write(new))
        for level, names in enumerate(self.levels):
            if len(names) < self.fanout:
                break
            # Read as plain files: over bucketed tables Spark would leave their files side by side.
            merged = self.spark.read.parquet(*[self.folders[n] for n in names])
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(merged))
            for name in names:
                self.spark.sql(f"DROP TABLE {name}")
            self.levels[level] = []

    def owners(self) -> DataFrame:
        """Every key with its owner."""
        return reduce(DataFrame.unionAll, self.runs())

    def close(self) -> None:
        """Forget the table names; the files stay for plans that still read them."""
        for level in self.levels:
            for name in level:
                self.spark.sql(f"DROP TABLE {name}")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(" \t\n\x0b\f\r")))


def _without(lines: Column, dropped: Column) -> Column:
    """Join the lines whose positions are not in ``dropped`` (sorted), in linear time."""
    before = F.concat(F.array(F.lit(-1)), F.slice(dropped, 1, F.size(dropped) - 1))
    marks = F.zip_with(dropped, before, lambda at, last: F.concat(
        F.repeat(F.lit("k"), at - last - 1), F.lit("d")))
    return let(F.split(F.rpad(F.array_join(marks, ""), F.size(lines), "k"), ""), lambda flags: F.array_join(
        F.filter(lines, lambda _, at: F.get(flags, at) == "k"), "\n"))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES, min_chars: int = MIN_CHARS) -> DataFrame:
    """Replace ``text`` by its remaining lines and add ``n_lines`` and ``n_dropped``.

    Documents enter in ``batches`` ranges of ``doc_id``.  Input columns named
    ``n_lines`` and ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id"), F.lit(LAST_DOC))
    keyed = (F.transform(_lines(F.col("text")), lambda line, at: F.struct(at.alias("at"), _key(line).alias("key"))))
    lines = stored(
        docs.select(order.alias("owner"), F.xxhash64("text").alias("body"),
                    F.explode(F.filter(keyed, lambda x: F.length(x["key"]) >= min_chars)).alias("line"))
        .select("owner", "body", "line.at", digest(F.col("line.key")).alias("d"))
        .select("owner", "body", "at", "d.a", "d.b"), "lines")
    cuts = lines.agg(F.percentile_approx("owner", [i / batches for i in range(batches)])).first()[0]
    edges = [None, *sorted(set((cuts or [])[1:])), None]
    runs = LineRuns(spark)
    for low, high in zip(edges, edges[1:], strict=False):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("owner") > low)
        if high is not None:
            batch = batch.where(F.col("owner") <= high)
        runs.add(batch)
    # The owner is part of the key, so the copies of one line spread over the tasks.
    dropped = stored(
        lines.join(runs.owners(), ["a", "b", "owner"], "left_anti")
        .groupBy("owner", "body").agg(F.sort_array(F.collect_set("at")).alias("dropped")), "dropped-lines")
    runs.close()
    rows = docs.drop("n_lines", "n_dropped")
    joined = rows.select(F.struct("*").alias("row"), order.alias("owner"), F.xxhash64("text").alias("body")) \
        .join(dropped, ["owner", "body"], "left")
    text = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))) \
        .otherwise(let(_lines(F.col("row.text")), lambda ls: _without(ls, F.col("dropped"))))
    return joined.select(
        *[(text.alias(c) if c == "text" else F.col("row")[c].alias(c)) for c in rows.columns],
        F.size(_lines(F.col("row.text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each document has and loses, with a checksum of the text that stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
