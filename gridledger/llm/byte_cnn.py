"""Name a text's language with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes, from its start to its end.
Filters of several widths slide over each window; the largest response of
every filter feeds a softmax over the languages.  The text's distribution is
the mean of its windows', weighted by their letters.  The network is trained
in numpy on one window from each of at most ``max_docs`` marked documents.

Null texts and texts without any letter are ``und`` with score 0, as is every
text when no document is marked.  Repeated rows get equal results.  Columns
named like the result's are replaced; others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.llm.arrays import pieces, text_buffer
from gridledger.llm.common import seeded_sample
from gridledger.session import table_path

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
MAX_DOCS = 8000
UNKNOWN = "und"
#: Byte classes: letters a-z without case, the bytes of non-ASCII characters, everything else.
CODES = np.zeros(256, np.uint8)
CODES[97:123] = CODES[65:91] = np.arange(1, 27)
CODES[128:] = 27 + np.arange(128) % 64
CODES[0xC2:0xF5] = 91 + np.arange(0x33) % 5
SIZE = 96


@dataclass
class Network:
    """One table per filter width and place (class by filter), and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Pooled responses of every window, and where each filter responded most."""
        pooled, places = [], []
        for table in self.filters:
            width = len(table)
            reach = codes.shape[1] - width + 1
            out = table[0][codes[:, :reach]]
            for j in range(1, width):
                out += table[j][codes[:, j:j + reach]]
            places.append(out.argmax(1))
            pooled.append(np.take_along_axis(out, places[-1][:, None], 1)[:, 0])
        return np.concatenate(pooled, 1) + self.bias, places

    def pool(self, codes: np.ndarray) -> np.ndarray:
        """``respond`` without the places, with neighbouring classes looked up in pairs."""
        pairs = codes[:, :-1].astype(np.int32) * SIZE + codes[:, 1:]
        pooled = []
        for table, pair in zip(self.filters, self._pairs(), strict=True):
            width = len(table)
            reach = codes.shape[1] - width + 1
            out = pair[0].take(pairs[:, :reach], 0)
            if width > 2:
                out += (pair[1].take(pairs[:, 2:2 + reach], 0) if width == 4 else table[2].take(codes[:, 2:2 + reach], 0))
            pooled.append(out.max(1))
        return np.concatenate(pooled, 1) + self.bias

    def _pairs(self) -> list[list[np.ndarray]]:
        if not hasattr(self, "_tables"):
            self._tables = [[(t[j][:, None] + t[j + 1][None]).reshape(SIZE * SIZE, -1)
                             for j in range(0, len(t) - 1, 2)] for t in self.filters]
        return self._tables

    def shares(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.weights + self.offset
        out = np.exp(logits - logits.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)


def windows(data: np.ndarray, ends: np.ndarray, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte classes of all windows, zero-padded, and the text each window belongs to, ``rows`` at a time."""
    counts = -(-np.diff(ends) // WINDOW)
    owners = np.repeat(np.arange(len(counts)), counts)
    starts = ends[owners] + (np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]) * WINDOW
    for at in range(0, len(owners), rows):
        owner = owners[at:at + rows]
        place = starts[at:at + rows, None] + np.arange(WINDOW)
        inside = place < ends[owner + 1, None]
        yield np.where(inside, CODES[data[np.where(inside, place, 0)]], np.uint8(0)), owner


def train(texts: list[str], marks: list[str], epochs: int = 12, seed: int = 3) -> Network:
    """Fit the network by Adam.  Windows are cut at random lengths, so short texts are learned too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(marks))
    goal = np.searchsorted(languages, marks)
    codes = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(codes, texts, strict=True):
        raw = np.frombuffer(text.encode()[:WINDOW], np.uint8)
        row[:len(raw)] = CODES[raw]
    shape = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    n = FILTERS * len(WIDTHS)
    net = Network(languages, shape, np.zeros(n, np.float32),
                  rng.normal(0, 0.2, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    params = [*net.filters, net.bias, net.weights, net.offset]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            x = codes[rows].copy()
            x[np.arange(WINDOW) >= (WINDOW * rng.random((len(rows), 1)) ** 2 + 6)] = 0
            pooled, places = net.respond(x)
            error = net.shares(pooled)
            error[np.arange(len(rows)), goal[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (pooled > 0)
            grads = []
            for k, table in enumerate(net.filters):
                part, grad = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(table)
                for j in range(len(table)):
                    np.add.at(grad[j], (np.take_along_axis(x, places[k] + j, 1), np.arange(FILTERS)[None]), part)
                grads.append(grad)
            grads += [back.sum(0), np.maximum(pooled, 0).T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(docs: DataFrame, max_docs: int = MAX_DOCS) -> Network | None:
    """Train on a seeded sample of marked documents; one random window of each reaches the driver."""
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW // 2, F.lit(1)))
    marked = docs.where(F.col("lang").isNotNull())
    # Texts are cut before they are sampled, so tasks send windows only.
    parts = marked.where(F.col("text").rlike(r"\p{L}")).select(
        "doc_id", "lang", F.substr("text", start.cast("int"), F.lit(WINDOW)).alias("part"))
    rows = seeded_sample(parts, F.xxhash64(F.lit(5), "doc_id"), max_docs, marked.count()).collect()
    rows = sorted((r.lang, r.part) for r in rows)
    return train([part for _, part in rows], [lang for lang, _ in rows]) if rows else None


def predict(docs: DataFrame, net: Network | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share) to every document."""
    docs = docs.drop("lang_pred", "score")
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text = batch.column("text")
            total, latin = np.zeros((batch.num_rows, len(net.languages))), np.zeros(batch.num_rows, bool)
            for codes, owner in windows(*text_buffer(text)):
                letters = (codes > 0).sum(1, keepdims=True)
                np.add.at(total, owner, net.shares(net.pool(codes)) * letters)
                latin[owner[((codes > 0) & (codes < 27)).any(1)]] = True
            weight = total.sum(1)
            known = weight > 0
            for i in np.flatnonzero(known & ~latin):
                known[i] = any(c.isalpha() for c in text[int(i)].as_py())
            best = total.argmax(1)
            share = np.where(known, total.max(1) / np.where(weight > 0, weight, 1), 0.0)
            names = [net.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(share, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def keep_identified(docs: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """The documents whose language can be named; texts without letters go.

    If no document is marked, there is nothing to learn from, and all texts with letters stay.
    """
    net = fit(docs, max_docs)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return predict(docs, net).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = (spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
            .withColumn("held_out", F.coalesce(held_out, F.lit(False))))
    net = fit(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), net).select("doc_id", "held_out", "lang_pred", "score")
