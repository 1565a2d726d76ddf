"""Group near-duplicate documents by MinHash, banding and connected components.

A document is its set of distinct five-word shingles, with A-Z in lower case;
a shorter text is one shingle of all its words.  Documents with equal sets are
one class.  Each class gets the minima of ``HASHES`` universal hash functions
over its shingles; classes that agree in all minima of a band meet in a
bucket.  Two documents are linked if at least 85 % of their joint shingles are
in both, which is checked on the full sets.

Inside a bucket, not all pairs are compared.  Each component met there sends the
class nearest to the middle of its copies, the one with the smallest share of
shingles that no other class has, and all of these are compared with the nearest
one of the bucket.  That joins most copies to a common original.

What is still apart is compared by rare shingles.  Two linked sets share so many
shingles that the rarest shared one stands near the front of both, if each is
sorted by how many classes hold a shingle.  How near follows from the two sizes.
So only these fronts are joined, and only between components.  Copies that differ from
their original in too many places have nothing but their own changes there,
so even a large group of them makes few pairs, and no link is lost.

The chance that no band shows a pair of 85 % similarity is below 1 in 100,000.
Components are joined by alternating large-star and small-star steps.

Null and empty texts have no shingles and are linked with nothing.  Rows equal
in text are one class, also under a null ``doc_id``.  Columns other than
``doc_id`` and ``text`` play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.llm.arrays import find_words, pieces, scrambled, text_buffer
from gridledger.llm.common import stored
from gridledger.session import table_path

WORDS = 5
BANDS, ROWS = 20, 5
HASHES = BANDS * ROWS
SIMILAR = 85
#: Pairs whose signatures agree in fewer minima are not compared in full; at 85 % similarity
#: the expected number is 85 and this lies seven standard deviations below it.
LEAST_AGREEING = 60

_random = np.random.default_rng(17)
_values = _random.integers(0, 1 << 63, 256, np.uint64)
PLACES = _random.integers(0, 1 << 62, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
SLOPES = _random.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, HASHES, np.uint64)
#: Values of bytes in words, the same for A-Z and a-z, and 0 for white space.
BYTE_VALUES = _values.copy()
BYTE_VALUES[65:91] = _values[97:123]
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = find_words(*text_buffer(column), BYTE_VALUES)
    words, first = found.hashes, found.first
    whole = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for j in range(WORDS):
        whole += words[j:j + len(whole)] * PLACES[j]
    whole = scrambled(whole)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= WORDS:
            sets.append(np.unique(whole[a:b - WORDS + 1]))
        elif b > a:
            sets.append(scrambled((words[a:b] * PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima of all hash functions: the upper half of ``a x + b`` for 32-bit ``x``."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    x = shingles >> np.uint64(32)
    for at in range(0, len(x), 2048):
        part = SLOPES[:, None] * x[None, at:at + 2048]
        part += OFFSETS[:, None]
        np.minimum(least, part.min(1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class key, set size and signature of each text.  Equal sets have equal keys."""
    for batch in pieces(batches):
        sets = shingle_sets(batch.column("text"))
        keys = np.array([scrambled(scrambled(s + np.uint64(1)).sum(keepdims=True) + np.uint64(len(s)))[0]
                         if len(s) else 0 for s in sets], np.uint64).view(np.int64)
        signs = [signature(s).tobytes() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("body"), pa.array(keys), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(signs, pa.binary())], names=["doc_id", "body", "node", "n_shingles", "signature"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each class, with the size of its set."""
    for batch in pieces(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("node").to_numpy(), sizes)), pa.array(np.concatenate(sets).view(np.int64)),
             pa.array(np.repeat(sizes, sizes))], names=["node", "bucket", "size"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough."""
    for batch in pieces(batches):
        left, right = shingle_sets(batch.column("text")), shingle_sets(batch.column("other"))
        same = []
        for a, b in zip(left, right, strict=True):
            both = len(np.intersect1d(a, b, assume_unique=True))
            same.append(100 * both >= SIMILAR * (len(a) + len(b) - both))
        yield batch.select(["u", "v"]).filter(pa.array(same, pa.bool_()))


def _agreeing(a: str, b: str) -> Column:
    """In how many minima two signatures agree."""
    return F.expr(f"aggregate(sequence(0, {HASHES - 1}), 0, (n, i) -> n + "
                  f"int(substring({a}, i * 4 + 1, 4) = substring({b}, i * 4 + 1, 4)))")


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``u``, ``v``); the root is the least node reachable.

    Large-star ties each node's larger neighbours to its least neighbour,
    small-star its smaller ones; a table that no longer changes is a forest of stars.
    """
    links = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                   "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = stored(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .where("u <> v").distinct(), "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        links = stored(large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionAll(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "small-star")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct()


def _fronts(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each class, as far as a link can depend on them.

    ``at`` is the place of the shingle (``bucket``) in the set of ``size``, rarest first, and
    ``own`` the share of shingles that no other class has.  These come first and are left out.
    A class without a row here has no link.
    """
    shingles = texts.select("node", "text").mapInArrow(_shingled, "node long, bucket long, size long")
    shared = shingles.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    node = Window.partitionBy("node")
    own = F.col("size") - F.count("*").over(node)
    return (shingles.join(shared, "bucket")
            .select("node", "bucket", "size", (own / F.col("size")).alias("own"),
                    (own + F.row_number().over(node.orderBy("n", "bucket")) - 1).alias("at"))
            .where(f"100 * (size - at) >= {SIMILAR} * size"))


def _elected(placed: DataFrame) -> DataFrame:
    """The middle class of each component in a bucket, paired with that of the whole bucket."""
    met = placed.groupBy("bucket", "root").agg(F.min(F.struct("own", "node")).alias("one"))
    hubs = met.groupBy("bucket").agg(F.min("one").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return _pairs(met.join(hubs, "bucket").where("one.node <> hub.node"), "one.node", "hub.node")


def _apart(placed: DataFrame) -> DataFrame:
    """Classes of different components that share a shingle near enough to the front of both.

    In each bucket, the classes outside its largest component are paired with the others.
    """
    sizes = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("k")).where("k > 1")
    open_buckets = stored(placed.join(largest.select("bucket", F.col("most.root").alias("main")), "bucket")
                          .select("bucket", "node", "root", "main", "size", (F.col("size") - F.col("at")).alias("rest")), "apart")
    outside = open_buckets.where("root <> main").select(
        "bucket", *[F.col(c).alias(f"{c}_x") for c in ("node", "root", "size", "rest")])
    # From these places on, both sets must still hold all the shingles that a link takes.
    near = f"{100 + SIMILAR} * least(rest, rest_x) >= {SIMILAR} * (size + size_x)"
    return _pairs(outside.join(open_buckets, "bucket").where("root_x <> root").where(near), "node_x", "node")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are linked: first by signature, then by their full sets."""
    signs, bodies = texts.select("node", "signature"), texts.select("node", "text")
    likely = stored(pairs.join(signs.toDF("u", "su"), "u").join(signs.toDF("v", "sv"), "v")
                    .where(_agreeing("su", "sv") >= LEAST_AGREEING).select("u", "v"), "pairs")
    return stored(likely.join(bodies.toDF("u", "text"), "u").join(bodies.toDF("v", "other"), "v")
                  .select("u", "v", "text", "other").mapInArrow(_compared, "u long, v long"), "similar")


def _rooted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``body`` (a hash of the text), ``n_shingles`` and ``root`` of every document.

    Documents with words have the same ``root`` if they are reachable over links.
    """
    body = F.xxhash64("text").alias("body")
    signed = stored(docs.select("doc_id", body, "text").mapInArrow(
        _signed, "doc_id long, body long, node long, n_shingles long, signature binary"), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("node")
               .agg(F.min("signature").alias("signature"), F.min("body").alias("body")))
    bands = stored(classes.select("node", F.posexplode(F.array(
        *[F.xxhash64(F.substring("signature", 4 * ROWS * b + 1, 4 * ROWS)) for b in range(BANDS)])).alias("band", "hash"))
        .select("node", F.xxhash64("band", "hash").alias("bucket")), "bands")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    bands = stored(bands.join(shared, "bucket"), "buckets")
    members = bands.select("node").distinct()
    # Texts and signatures of the classes that meet another one.
    texts = stored(classes.join(members, "node").join(
        docs.select(body, "text").dropDuplicates(["body"]), "body").select("node", "signature", "text"), "candidates")
    fronts = stored(_fronts(texts), "fronts")
    bands = bands.join(fronts.select("node", "own").distinct(), "node")
    roots = stored(members.withColumn("root", F.col("node")), "roots")
    for buckets, paired in ((bands, _elected), (fronts, _elected), (fronts, _apart)):
        pairs = paired(buckets.join(roots, "node"))
        links = _similar(pairs, texts)
        if not links.isEmpty():
            known = links.join(roots.toDF("u", "ru"), "u").join(roots.toDF("v", "rv"), "v")
            joined = components(known.select(F.col("ru").alias("u"), F.col("rv").alias("v"))).toDF("root", "top")
            roots = stored(roots.join(joined, "root", "left").select("node", F.coalesce("top", "root").alias("root")),
                           "roots")
    return signed.select("doc_id", "body", "node", "n_shingles").join(roots, "node", "left").select(
        "doc_id", "body", "n_shingles", F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``body`` (a hash of the text), ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` among all documents reachable over links.
    """
    named = _rooted(docs)
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return named.join(least, "root", "left").select(
        "doc_id", "body", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group: the one with the smallest ``doc_id``, then the least text hash.

    A null ``doc_id`` comes last.  Documents without words are all kept, except for repeats of one row.
    """
    rooted = _rooted(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "body")
    chosen = (rooted.where("n_shingles > 0").groupBy("root").agg(F.min(row).alias("row")).select("row.doc_id", "row.body")
              .unionAll(rooted.where("n_shingles = 0").select("doc_id", "body")).toDF("_doc", "_chosen"))
    docs = docs.withColumn("_body", F.xxhash64("text"))
    return (docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_body") == F.col("_chosen")), "left_semi")
            .dropDuplicates(["doc_id", "_body"]).drop("_body"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document, and whether it is the one to keep."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id",
                                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
