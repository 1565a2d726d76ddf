"""Score document quality with a linear-chain conditional random field over lines.

Every line is good or bad.  A line's evidence comes from its own features and
those of the lines before and after it; transitions tie neighbours together.
Forward-backward gives each line's probability of being good, and the
document's score is their mean weighted by line length.

Training lines carry their document's label.  The field is fitted in numpy on
at most ``max_docs`` labelled documents, whose line features are computed in
the tasks; of a long one, the middle ``MAX_LINES`` lines are learned from.  Null and empty texts are one empty line and get a score, too.
Without labels every score is 0.5.  Repeated rows get equal scores.  A column
named ``score`` is replaced; others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.llm.arrays import pieces, text_buffer
from gridledger.llm.common import seeded_sample
from gridledger.session import table_path

MAX_DOCS, MAX_LINES = 4000, 500
THRESHOLD = 0.3
SPACE, SMALL, CAPITAL, DIGIT, SENTENCE, SYMBOL, OTHER = range(7)
KINDS = np.full(256, SYMBOL, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = SMALL, CAPITAL, DIGIT, OTHER
KINDS[[ord(c) for c in ".,;:?'\"()-"]] = SENTENCE
#: Random values whose sum tells words apart, whatever their place in the text.
WORD_SUMS = np.random.default_rng(1).integers(1, 1 << 40, 256)
FEATURES, LENGTH = 11, 6


def line_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and the number of lines of each text."""
    size, texts = np.diff(ends), len(ends) - 1
    # Each text gets a closing line feed, so that no line is without a byte.
    full = np.full(len(data) + texts, 10, np.uint8)
    full[np.arange(len(data)) + np.repeat(np.arange(texts), size)] = data
    stops = np.flatnonzero(full == 10)
    starts = np.concatenate([[0], stops[:-1] + 1])
    counts = np.diff(np.searchsorted(stops, ends + np.arange(texts + 1)))
    length = stops - starts
    kinds, safe = KINDS[full], np.maximum(length, 1)
    shares = [np.add.reduceat(kinds == k, starts, dtype=np.int64) / safe
              for k in (SMALL, CAPITAL, DIGIT, SENTENCE, SYMBOL, OTHER)]
    blank = kinds == SPACE
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    line_of = np.searchsorted(stops, begins)
    words = np.bincount(line_of, minlength=len(stops))
    again = np.zeros(len(stops))
    if len(begins):
        sums = np.add.reduceat(np.where(blank, 0, WORD_SUMS[full]), begins)
        same = np.concatenate([[False], sums[1:] == sums[:-1]])
        again = np.bincount(line_of, same, minlength=len(stops))
    last = kinds[np.maximum(stops - 1, 0)]
    table = np.stack([*shares, np.log1p(length) / 5, safe / np.maximum(words, 1) / 10, again / np.maximum(words, 1),
                      (last == SENTENCE) & (length > 0), length == 0], 1)
    return np.minimum(table, 3).astype(np.float32), length, counts


def with_neighbours(table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A line's features beside those of the lines before and after it in the same text."""
    first = np.cumsum(counts) - counts
    before, after = np.roll(table, 1, 0), np.roll(table, -1, 0)
    before[first[counts > 0]] = 0
    after[(first + counts - 1)[counts > 0]] = 0
    return np.concatenate([table, before, after, np.ones((len(table), 1), np.float32)], 1)


def log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


@dataclass
class Field:
    """Weights of a line's evidence for "good", and log transition weights (from, to)."""

    weights: np.ndarray
    moves: np.ndarray
    #: Slope and offset that turn a document's mean (as log odds) into a probability.
    scale: tuple[float, float] = (1.0, 0.0)

    def documents(self, table: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The length-weighted mean of each document's lines, calibrated."""
        good, _ = self.marginals(table, counts)
        weight, owner = length + 1.0, np.repeat(np.arange(len(counts)), counts)
        return 1 / (1 + np.exp(-self.scale[0] * log_odds(
            np.bincount(owner, good * weight) / np.bincount(owner, weight)) - self.scale[1]))

    def marginals(self, table: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected number of each transition."""
        evidence = np.clip(table @ self.weights, -20, 20)
        local = np.stack([np.exp(-evidence / 2), np.exp(evidence / 2)], 1)
        order = np.argsort(-counts, kind="stable")
        first, counts = (np.cumsum(counts) - counts)[order], counts[order]
        steps, move = np.exp(self.moves), np.zeros((2, 2))
        ahead, back = np.empty_like(local), np.ones_like(local)
        active = [int(np.searchsorted(-counts, -t, "left")) for t in range(int(counts.max(initial=0)))]
        for t, n in enumerate(active):
            at = first[:n] + t
            now = local[at] if t == 0 else (ahead[at - 1] @ steps) * local[at]
            ahead[at] = now / now.sum(1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = first[:active[t]] + t
            right = back[at] * local[at]
            pair = ahead[at - 1][:, :, None] * steps * right[:, None, :]
            move += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            left = right @ steps.T
            back[at - 1] = left / left.sum(1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(1), move


def train(table: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 150) -> Field:
    """Maximum likelihood by Adam with a small quadratic penalty."""
    field = Field(np.zeros(table.shape[1]), np.zeros((2, 2)))
    goal = np.repeat(labels, counts).astype(float)
    kept = np.zeros((2, 2))
    for label in (0, 1):
        kept[label, label] = (counts[labels == label] - 1).sum()
    first, second = [np.zeros(table.shape[1]), np.zeros((2, 2))], [np.zeros(table.shape[1]), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        good, moves = field.marginals(table, counts)
        grads = [table.T @ (good - goal) / len(goal) + 1e-4 * field.weights,
                 (moves - kept) / len(goal) + 1e-3 * field.moves]
        for p, g, m, v in zip((field.weights, field.moves), grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return field


def calibrate(field: Field, table: np.ndarray, length: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Field:
    """Fit ``scale`` to the documents' labels by Newton's method, with a small penalty."""
    x = np.stack([log_odds(field.documents(table, length, counts)), np.ones(len(labels))], 1)
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, x.T @ (p - labels) + 0.1 * (w - [1, 0])), -1, 1)
    return Field(field.weights, field.moves, (max(float(w[0]), 0.0), float(w[1])))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> Field | None:
    """Fit on a seeded sample of ``labels`` (``doc_id``, ``quality``) joined to their texts."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    sample = seeded_sample(known, F.xxhash64(F.lit(9), "doc_id", "quality"), max_docs, known.count())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            table, _, counts = line_features(*text_buffer(batch.column("text")))
            first = np.cumsum(counts) - counts + np.maximum(counts - MAX_LINES, 0) // 2
            rows = [table[a:a + n].tobytes() for a, n in zip(first, np.minimum(counts, MAX_LINES), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"),
                                              pa.array(rows, pa.binary())], names=["doc_id", "quality", "lines"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
            .mapInArrow(features, "doc_id long, quality int, lines binary").collect())
    if not rows:
        return None
    rows.sort()
    tables = [np.frombuffer(r.lines, np.float32).reshape(-1, FEATURES) for r in rows]
    counts, labels = np.array([len(t) for t in tables]), np.array([r.quality for r in rows])
    lines = np.concatenate(tables)
    table, length = with_neighbours(lines, counts), np.expm1(lines[:, LENGTH] * 5)
    return calibrate(train(table, counts, labels), table, length, counts, labels)


def score(docs: DataFrame, field: Field | None) -> DataFrame:
    """Add ``score``, from 0 (bad) to 1 (good), to every document."""
    docs = docs.drop("score")
    if field is None:
        return docs.withColumn("score", F.lit(0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            table, length, counts = line_features(*text_buffer(batch.column("text")))
            share = field.documents(with_neighbours(table, counts), length, counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(share, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out of training."""
    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))

    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out())
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
