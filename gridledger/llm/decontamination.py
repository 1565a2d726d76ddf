"""Find benchmark passages in documents by winnowing.

Texts are lower-cased (A-Z) and cut into words of digits, letters a-z and
non-ASCII characters.  Of every ``SPAN - GRAM + 1`` neighbouring word k-grams
the least hash is kept as a fingerprint, so any ``SPAN`` words that a document
and a benchmark item share leave the same fingerprint in both.  Documents and
items are joined on fingerprints.  In the documents that match, every span is
then compared in full, which extends each hit to all the words it covers.

An item with fewer than ``SPAN`` words, but at least one, counts as one span
of its own length; the lengths that occur get fingerprints of their own.  Null
and empty texts have no words and never match.  Copies of a text are examined
once.  Columns named like the result's are replaced; others pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.common import LOWER, UPPER, broadcast_if_small, digest, let, stored
from gridledger.session import table_path

SPAN = 10
GRAM = 5
#: ASCII characters between words.
GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
RESULT = ("n_words", "n_hit", "n_items", "items", "contaminated")


def _words(text: Column) -> Column:
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + GAPS, LOWER + " " * len(GAPS))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def _full(values: Column, reach: int) -> Column:
    """The values whose window of ``reach`` neighbours lies inside the array."""
    return F.slice(values, 1, F.greatest(F.size(values) - (reach - 1), F.lit(0)))


def _grams(words: Column, length: int) -> Column:
    return _full(F.transform(words, lambda w, i: F.xxhash64(
        w, *[F.get(words, i + j) for j in range(1, length)])), length)


def fingerprints(words: Column, short: Sequence[int] = ()) -> Column:
    """Winnowed k-gram hashes, and all hashes of the given short lengths."""
    window = SPAN - GRAM + 1
    least = let(_grams(words, GRAM), lambda h: _full(F.transform(
        h, lambda x, i: F.least(x, *[F.get(h, i + j) for j in range(1, window)])), window))
    return F.array_distinct(F.concat(least, *[_grams(words, n) for n in short]))


def _spans(words: Column, lengths: Sequence[int]) -> Column:
    """Every span of the given lengths with its place and a 128-bit fingerprint."""
    def of(length: int) -> Column:
        return _full(F.transform(words, lambda _, i: F.struct(
            i.alias("start"), (i + length).alias("end"),
            digest(F.array_join(F.slice(words, i + 1, length), " ")).alias("span"))), length)
    return F.concat(*[of(n) for n in lengths])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``n_items``, ``items`` (ids as sorted strings) and ``contaminated``."""
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
                   .where(F.size("words") > 0), "benchmark-words")
    short = sorted(r[0] for r in items.select(F.size("words")).where(F.size("words") < SPAN).distinct().collect())
    lengths = [*short, SPAN]
    own = F.least(F.size("words"), F.lit(SPAN))
    marks = stored(items.select(F.explode(F.coalesce(
        F.when(own == SPAN, fingerprints(F.col("words"))),
        *[F.when(own == n, _grams(F.col("words"), n)) for n in short])).alias("mark")).distinct(), "benchmark-marks")
    spans = stored(items.select("item", F.explode(F.coalesce(
        *[F.when(own == n, _spans(F.col("words"), [n])) for n in lengths])).alias("s"))
        .select("item", "s.span").distinct(), "benchmark-spans")

    docs = docs.drop(*RESULT)
    body = digest("text")
    matched = stored(
        docs.select(body.alias("body"), let(_words(F.col("text")), lambda w: fingerprints(w, short)).alias("marks"))
        .select("body", F.explode("marks").alias("mark"))
        .join(broadcast_if_small(marks), "mark", "left_semi").select("body").distinct(), "matched-texts")
    texts = (docs.select(body.alias("body"), "text").join(broadcast_if_small(matched), "body", "left_semi")
             .dropDuplicates(["body"]))
    hits = stored(
        texts.select("body", F.explode(let(_words(F.col("text")), lambda w: _spans(w, lengths))).alias("s"))
        .select("body", "s.start", "s.end", "s.span")
        .join(broadcast_if_small(spans.select("span").distinct()), "span", "left_semi"), "benchmark-hits")
    covered = hits.groupBy("body").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs")).select(
        "body", F.aggregate(
            "runs", F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
            lambda s, r: F.struct(F.greatest(s["to"], r["end"]).alias("to"),
                                  (s["n"] + F.greatest(r["end"] - F.greatest(r["start"], s["to"]), F.lit(0))).alias("n")),
            lambda s: s["n"]).cast("long").alias("n_hit"))
    named = (hits.select("body", "span").distinct().join(spans, "span").groupBy("body")
             .agg(F.sort_array(F.collect_set("item")).alias("items")))
    found = stored(covered.join(named, "body"), "benchmark-found")
    return (docs.select(F.struct("*").alias("row"), body.alias("body"),
                        F.size(_words(F.col("text"))).cast("long").alias("n_words"))
            .join(broadcast_if_small(found, 50_000), "body", "left")
            .select("row.*", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no span with the benchmark."""
    return find_benchmark_text(docs, benchmark).where(~F.col("contaminated")).select(*docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that occur in benchmark items, and which items those are."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
