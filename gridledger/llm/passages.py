"""Remove passages that an earlier document, or an earlier place, already holds.

A passage is at least ``WINDOW`` words long.  Every text is cut into blocks of
``BLOCK`` words, end to end.  A window of ``WINDOW`` words always holds a whole
block, wherever it begins, so two equal windows show the words of a block of
each text inside the other one.  The steps are:

1. The blocks are the index; every run of ``BLOCK`` words in any text probes it.
   The probes are short fingerprints, reduced to one a piece of text before
   they are shuffled.  Blocks that nothing else matches end here.
2. Only windows around matched blocks are compared in full (128-bit hashes).
   Each distinct window belongs to the place where it starts first.
3. Windows that belong to another place are repeats.  Overlapping ones join to
   maximal repeated passages, and their words go.

What is compared is always the input, not what is left of it.  A document comes
before another if its ``doc_id`` is smaller, null last; under one ``doc_id``, texts
are ordered by their hash.  Rows equal in both are one document.  Later copies of
a whole text lose all windows and need no comparison.  Null and empty texts have
no words.  Columns named like the result's are replaced; others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.llm.arrays import Words, find_words, keep_words, pieces, scrambled, text_buffer
from gridledger.llm.common import digest, stored
from gridledger.session import table_path

WINDOW = 20
#: The longest block that every window holds whole, wherever it begins.
BLOCK = (WINDOW + 1) // 2
RESULT = ("n_words", "n_removed")

_random = np.random.default_rng(29)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
#: Two independent hash functions over the words of a window; blocks use the first.
PLACES = _random.integers(0, 1 << 62, (2, WINDOW), np.uint64) * np.uint64(2) + np.uint64(1)


def _runs(words: np.ndarray, length: int, places: np.ndarray) -> np.ndarray:
    """The hash of ``length`` words from each word on; the last ones run past the end and mean nothing."""
    out = np.zeros(len(words), np.uint64)
    for j in range(min(length, len(words))):
        out[:len(words) - j] += words[j:] * places[j]
    return scrambled(out)


def _inside(words: Words, length: int) -> np.ndarray:
    """Which words have ``length`` words of their text from them on, in texts that hold a window."""
    sizes = np.diff(words.first)
    left = np.repeat(words.first[1:], sizes) - np.arange(len(words.hashes))
    return (left >= length) & (np.repeat(sizes, sizes) >= WINDOW)


def _block_places(words: Words) -> np.ndarray:
    """The words at which blocks begin."""
    at = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    return np.flatnonzero((at % BLOCK == 0) & _inside(words, BLOCK))


def _spread(starts: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` places before a start to ``after`` places from it on."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.maximum(starts - before, 0), 1)
    np.add.at(edges, np.minimum(starts + after, size), -1)
    return np.cumsum(edges[:-1]) > 0


def _flat(lists: pa.Array, words: Words, step: int = 1) -> np.ndarray:
    """Places within each text as places among all words."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) * step + np.repeat(words.first[:-1], sizes)


def _compared(words: Words, blocks: pa.Array) -> np.ndarray:
    """The windows that hold a matched block of their text."""
    near = _spread(_flat(blocks, words, BLOCK), WINDOW - BLOCK, 1, len(words.hashes))
    return near & _inside(words, WINDOW)


def _matched_blocks(texts: DataFrame) -> DataFrame:
    """``body`` and ``blocks``: the numbers of the blocks of each text whose words occur elsewhere, too."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Enough bits to tell nearly all runs apart; a wrong match costs one comparison.
    spare = np.uint64(64 - min(62, size.bit_length() + 5))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprints, each followed by two bits: met again in this piece, and begins a block."""
        for batch in pieces(batches):
            words = find_words(*text_buffer(batch.column("text")), BYTE_VALUES)
            runs = _runs(words.hashes, BLOCK, PLACES[0]) >> spare << np.uint64(2)
            runs[_block_places(words)] |= np.uint64(1)
            runs = np.sort(runs[_inside(words, BLOCK)])
            if len(runs):
                first = np.flatnonzero(np.diff(runs >> np.uint64(2), prepend=~runs[:1]))
                again = np.diff(first, append=len(runs)) > 1
                out = np.bitwise_or.reduceat(runs, first) | again.astype(np.uint64) << np.uint64(1)
                yield pa.RecordBatch.from_arrays([pa.array(out.view(np.int64))], names=["probe"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(*text_buffer(batch.column("text")), BYTE_VALUES)
            places = _block_places(words)
            runs = _runs(words.hashes, BLOCK, PLACES[0])[places] >> spare
            owner = np.searchsorted(words.first, places, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("body").take(pa.array(owner)), pa.array(((places - words.first[owner]) // BLOCK).astype(np.int32)),
                 pa.array(runs.view(np.int64))], names=["body", "block", "run"])

    # Hardly any probes are equal here, so they are grouped after the shuffle only.
    met = (texts.select("text").mapInArrow(probes, "probe long")
           .select("probe", F.shiftright("probe", 2).alias("run")).repartition("run").groupBy("run")
           .agg(F.count("*").alias("n"), F.bit_or(F.col("probe").bitwiseAND(3)).alias("marks"))
           .where("marks % 2 = 1 and (n > 1 or marks > 1)").select("run"))
    return (texts.mapInArrow(blocks, T.StructType([texts.schema["body"], T.StructField("block", T.IntegerType()),
                                                   T.StructField("run", T.LongType())]))
            .join(stored(met, "matched-runs"), "run").groupBy("body").agg(F.collect_set("block").alias("blocks")))


def _first_windows(texts: DataFrame) -> DataFrame:
    """``body`` and ``firsts``: the compared windows of each text that start nowhere earlier."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(*text_buffer(batch.column("text")), BYTE_VALUES)
            at = np.flatnonzero(_compared(words, batch.column("blocks")))
            owner = np.searchsorted(words.first, at, "right") - 1
            one, two = (pa.array(_runs(words.hashes, WINDOW, p)[at].view(np.int64)) for p in PLACES)
            yield pa.RecordBatch.from_arrays(
                [one, two, batch.column("doc").take(pa.array(owner)),
                 pa.array((at - words.first[owner]).astype(np.int32))], names=["one", "two", "doc", "start"])

    schema = T.StructType([T.StructField("one", T.LongType()), T.StructField("two", T.LongType()), texts.schema["doc"],
                           T.StructField("start", T.IntegerType())])
    return (texts.select("doc", "text", "blocks").mapInArrow(windows, schema)
            .groupBy("one", "two").agg(F.min(F.struct("doc", "start")).alias("first"))
            .groupBy("first.doc.body").agg(F.collect_list("first.start").alias("firsts")))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its remaining words, joined by single spaces, and add ``n_words`` and ``n_removed``."""
    docs = docs.drop(*RESULT)
    doc = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest("text").alias("body"))
    # The first document of each text.  Later copies have no row here.
    firsts = docs.select(doc.alias("doc")).groupBy("doc.body").agg(F.min("doc").alias("doc"))
    matched = _matched_blocks(docs.select(digest("text").alias("body"), "text"))
    firsts = stored(firsts.join(matched, "body", "left"), "matched-blocks")
    compared = docs.select(doc.alias("doc"), "text").join(firsts.where("blocks is not null").drop("body"), "doc")
    known = firsts.join(stored(_first_windows(compared), "first-windows"), "body", "left").drop("body")
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc")).join(known.withColumn("copy", F.lit(False)), "doc", "left") \
        .select("row", F.col("row.text").alias("text"), "blocks", "firsts", F.coalesce("copy", F.lit(True)).alias("copy"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, ends = text_buffer(batch.column("text"))
            words = find_words(data, ends, BYTE_VALUES)
            sizes = np.diff(words.first)
            repeated = _compared(words, batch.column("blocks"))
            repeated[_flat(batch.column("firsts"), words)] = False
            copy = batch.column("copy").to_numpy(zero_copy_only=False)
            repeated |= np.repeat(copy, sizes) & _inside(words, WINDOW)
            gone = _spread(np.flatnonzero(repeated), 0, WINDOW, len(repeated))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), keep_words(data, ends, words, ~gone), pa.array(sizes), pa.array(removed)],
                names=["row", "kept", *RESULT])

    schema = T.StructType([rows.schema["row"], T.StructField("kept", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in RESULT]])
    return rows.mapInArrow(remove, schema).select(
        *[F.col("kept").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], *RESULT)


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document has and loses to earlier passages, with a checksum of the words that stay."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", *RESULT, F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
