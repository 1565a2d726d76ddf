"""Rank documents for many queries at once, and compute what queries share only once.

A query (item) is the set of its terms.  A document's score for it is the sum of
what each term contributes there, so queries with common terms share partial
sums.  Before any document is read, sets of terms that several items hold are
mined: the largest one becomes a node of its own and is taken out of all sets
that hold it, again and again, until no two sets share ``LEAST_SHARED`` terms.  The
result is a graph in which every sum is computed from smaller ones.

1. Each document's terms are counted once; only counts of terms in some item stay.
2. From these, each task fills the accumulators of the shared nodes for some
   hundred documents at a time, then the items' scores, and keeps each item's best.
3. The tasks' best are ranked together.

Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower
case.  A term's contribution rises with its count in the document, and falls with
the document's length and with the number of documents that hold the term.  All
of it is integer arithmetic, so results do not depend on the order of addition.

Items come in blocks of about ``BLOCK_TERMS`` terms; a larger set of items reads
the counts once a block.  Null and empty texts have no terms: such documents are
never found, and such items find nothing.  Equal scores are ordered by
``doc_id``, null last; repeated documents are ranked one after another.  Items
equal in ``item_id`` and text are one.  Other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.llm.arrays import find_words, pieces, text_buffer
from gridledger.llm.common import stored
from gridledger.session import table_path

TOP = 10
BLOCK_TERMS = 20_000
LEAST_SHARED = 3
#: Room for the contributions of the documents at work, in numbers.
CELLS = 1 << 21

BYTE_VALUES = np.random.default_rng(31).integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
#: ASCII characters between terms.
BYTE_VALUES[[b for b in range(128) if not chr(b).isalnum()]] = 0


@dataclass
class Sum:
    """A sum of terms' contributions and of earlier sums."""

    terms: np.ndarray
    parts: list[int]


def shared_sums(items: list[np.ndarray], n_terms: int) -> tuple[list[Sum], list[int]]:
    """Sums in an order in which each needs earlier ones only, and the place of each item's own.

    ``items`` holds each item's term numbers.
    """
    sets = np.zeros((len(items), n_terms), np.float32)
    for row, terms in zip(sets, items, strict=True):
        row[terms] = 1
    sizes = [int(n) for n in sets.sum(1)]
    parts: list[list[int]] = [[] for _ in items]
    common = sets @ sets.T
    np.fill_diagonal(common, 0)
    while common.size and common.max() >= LEAST_SHARED:
        a, b = np.unravel_index(common.argmax(), common.shape)
        node = sets[a] * sets[b]
        size = int(node.sum())
        holders = np.flatnonzero(sets @ node == size)
        for h in holders:
            parts[h].append(len(parts))
        sets[holders] -= node
        sets = np.concatenate([sets, node[None]])
        parts.append([])
        sizes.append(size)
        changed = np.append(holders, len(sets) - 1)
        common = np.pad(common, (0, 1))
        common[changed] = sets[changed] @ sets.T
        common[:, changed] = common[changed].T
        np.fill_diagonal(common, 0)
    # A node has fewer terms than any set that holds it, unless it is the whole set; then it is the newer one.
    order = sorted(range(len(parts)), key=lambda i: (sizes[i], -i))
    place = {old: new for new, old in enumerate(order)}
    sums = [Sum(np.flatnonzero(sets[i]), [place[p] for p in parts[i]]) for i in order]
    return sums, [place[i] for i in range(len(items))]


def add_up(sums: list[Sum], terms: np.ndarray) -> np.ndarray:
    """All sums for the documents whose contributions are the columns of ``terms``."""
    out = np.zeros((len(sums), terms.shape[1]), np.int64)
    for row, s in zip(out, sums, strict=True):
        if len(s.terms):
            terms[s.terms].sum(0, out=row)
        for part in s.parts:
            row += out[part]
    return out


def _item_terms(items: DataFrame) -> DataFrame:
    """``item`` (a hash of id and text), ``item_id`` and the distinct ``terms``, as hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(*text_buffer(batch.column("text")), BYTE_VALUES)
            terms = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(terms, pa.list_(pa.int64()))], names=["item", "terms"])

    rows = items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text").dropDuplicates(["item"])
    terms = rows.select("item", "text").mapInArrow(run, "item long, terms array<long>")
    return stored(rows.select("item", "item_id").join(terms, "item"), "search-items")


def _counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``size`` (all terms with repeats), and the ``terms`` of the vocabulary with their ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(*text_buffer(batch.column("text")), BYTE_VALUES)
            sizes = np.diff(words.first)
            term = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[term] == words.hashes
            owner = np.repeat(np.arange(len(sizes)), sizes)
            pairs, counts = np.unique(owner[known] * len(vocabulary) + term[known], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes),
                 pa.ListArray.from_arrays(ends, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], names=["doc_id", "size", "terms", "counts"])

    return stored(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, size long, terms array<int>, counts array<int>").where("size > 0"), "term-counts")


def _holders(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for r in counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r.term] = r.n
    return out


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, unnamed: np.ndarray, top: int) -> list[np.ndarray]:
    """The rows of each item's ``top`` highest scores."""
    order = np.lexsort((doc, unnamed, -score, item))
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return [column[order[rank < top]] for column in (item[np.argsort(order)], score, doc, unnamed)]


def _search_block(counted: DataFrame, items: list[np.ndarray], names: np.ndarray, n_terms: int, top: int) -> DataFrame:
    """Each task's best documents for each item of a block."""
    n_docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in _holders(counted, n_terms)],
                       np.int64)
    sums, own = shared_sums(items, n_terms)
    width = max(CELLS // (n_terms + len(sums)), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
        for whole in batches:
            for at in range(0, whole.num_rows, width):
                batch = whole.slice(at, width)
                size = batch.column("size").to_numpy()
                ids, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                column = np.repeat(np.arange(len(size)), batch.column("terms").value_lengths().to_numpy())
                room = 100 - 90 + 90 * size * n_docs // length
                terms = np.zeros((n_terms, len(size)), np.int64)
                terms[ids, column] = weights[ids] * (1_000_000_000 * counts // (1000 * counts + 8 * room[column]))
                scores = add_up(sums, terms)[own]
                least = np.ones(len(own), np.int64)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(own)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
                item, row = np.nonzero(scores >= least[:, None])
                doc = batch.column("doc_id")
                new = [item, scores[item, row], doc.fill_null(0).to_numpy()[row], doc.is_null().to_numpy(zero_copy_only=False)[row]]
                best = _best(*[np.concatenate(pair) for pair in zip(best, new, strict=True)], top)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[best[0]]), pa.array(best[2], mask=best[3]), pa.array(best[1])], names=["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's best documents with a score above 0."""
    items = _item_terms(items)
    blocks = -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    found = []
    for block in range(max(blocks, 1)):
        rows = sorted(items.where(F.pmod("item", F.lit(max(blocks, 1))) == block).where(F.size("terms") > 0).collect(),
                      key=lambda r: r["item"])
        terms = [np.array(r.terms, np.int64).view(np.uint64) for r in rows]
        vocabulary = np.unique(np.concatenate([*terms, np.zeros(1, np.uint64)]))
        found.append(_search_block(_counted(docs, vocabulary), [np.searchsorted(vocabulary, t) for t in terms],
                                   np.array([r["item"] for r in rows], np.int64), len(vocabulary), top))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # The best of each of 64 parts first, so that no task sorts what all tasks found for an item.
    parts = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    best = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
            .where(F.col("rank") <= top).join(items.select("item", "item_id"), "item")
            .select("item_id", "rank", "doc_id", "score"))


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each item of the benchmark."""
    return rank_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "benchmark")))
