"""Keep documents whose character and word histograms look like a language.

Two histograms describe a text: characters by class, and the most common words
of a language among all words.  Languages are learned from the documents marked
with one in ``lang``: the ``COMMON`` words that occur most often in them, and the
sum of their histograms as the language's reference.  A document is compared with every
reference by Jensen-Shannon distance (base 2, from 0 to 1) and judged by the
nearest one.  Short texts stray further from any reference by chance, so texts
under ``FULL_WORDS`` words get wider limits.  The limits lie above the
distances of nearly all labelled good prose.

Before that, a text fails outright if it has fewer than 50 words, or if more
than half of its words lie in three-word windows that occur twice or more.
Null and empty texts have no words and distance 1.  A corpus without any marked language has
no reference, and then only the outright rules apply.  Columns named like the
result's are replaced; others pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.llm.common import GAP, let, stored
from gridledger.session import table_path

#: How many of its most frequent words describe a language.
COMMON = 14
#: Sentence marks that are no part of a word.
MARKS = ".,;:?!"
#: Character classes, the frequent ones first; all other characters form one more class.
CLASSES = {
    "small": r"[a-z]+", "space": r"[\x20\x09-\x0D]+", "capital": r"[A-Z]+", "beyond_ascii": r"[^\x00-\x7F]+",
    "digit": r"[0-9]+", "sentence": r"[.,;:?'\"()-]+",
}
SYMBOLS = r"[#*$%&|<>]+"
FULL_WORDS = 100
#: Largest distances (classes, words) of texts under and from FULL_WORDS words.
SHORT_LIMITS = (0.28, 0.31)
LIMITS = (0.23, 0.24)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Window hashes are sorted with the window's place in their low bits, so
    equal windows become neighbours; 64-bit hashes lose only as many bits as
    the text's length needs.
    """
    def count(bits: Column) -> Column:
        keys = F.transform(words, lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long")))
        in_order = F.sort_array(F.slice(keys, 1, F.greatest(F.size(words) - 2, F.lit(0))))

        def same(a: Column, b: Column) -> Column:
            return F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0

        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        found = let(in_order, lambda k: F.filter(k, lambda x, i: same(x, F.get(k, i + 1)) | same(x, F.get(k, i - 1))))
        places = F.transform(found, lambda x: x.bitwiseAND(low))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(F.sort_array(places), start, lambda s, p: F.struct(
            p.alias("last"), (s["n"] + F.least(p - s["last"], F.lit(3))).alias("n")), lambda s: s["n"])
    return let(F.coalesce(F.length(F.bin(F.size(words))), F.lit(0)), count)


def _plain(word: Column) -> Column:
    """A word without case and sentence marks."""
    return F.btrim(F.lower(word), F.lit(MARKS))


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The ``COMMON`` most frequent words of each language that documents are marked with.

    A word has a letter.  All marked texts are counted; ``COMMON`` rows a language reach the driver.
    """
    spelled = (docs.where(F.col("lang").isNotNull()).select("lang", F.explode(F.split("text", GAP)).alias("spelled"))
               .groupBy("lang", "spelled").agg(F.count(F.lit(1)).alias("n")))
    counted = spelled.groupBy("lang", _plain(F.col("spelled")).alias("word")).agg(F.sum("n").alias("n"))
    counted = counted.where(F.col("word").rlike(r"\p{L}"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found: dict[str, list[str]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= COMMON).orderBy("lang", "place").collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return found


def vocabulary(common: dict[str, list[str]]) -> list[str]:
    """The common words of all languages, in the order of ``by_word``."""
    return sorted({w for words in common.values() for w in words})


def _word_counts(words: Column, wanted: list[str]) -> Column:
    """How often each wanted word occurs, ignoring case and sentence marks."""
    if not wanted:
        return F.array().cast("array<bigint>")
    common = F.filter(F.transform(words, _plain), lambda w: w.isin(wanted))
    return let(common, lambda c: F.array(*[(F.size(c) - F.size(F.array_remove(c, w))).cast("long") for w in wanted]))


def _class_counts(text: Column) -> Column:
    """Characters of each class, of none, and symbols.

    Each class is counted in what the earlier ones leave, which soon is a small part of the text.
    """
    def count(left: Column, classes: list[str]) -> Column:
        if not classes:
            symbols = F.length(left) - F.length(F.regexp_replace(left, SYMBOLS, ""))
            return F.array(F.length(left), symbols).cast("array<bigint>")
        return let(F.regexp_replace(left, classes[0], ""), lambda rest: F.concat(
            F.array((F.length(left) - F.length(rest)).cast("long")), count(rest, classes[1:])))
    return count(text, list(CLASSES.values()))


def measure(docs: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """Add the counts that the rules and histograms need."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    counted = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated(w).alias("n_repeat_words"),
        _word_counts(w, vocabulary(common)).alias("by_word")))
    return (docs.withColumns({
        "_counted": counted, "_classes": _class_counts(text), "_length": F.length(text).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
        .withColumns({
            "n_words": F.col("_counted.n_words"), "n_repeat_words": F.col("_counted.n_repeat_words"),
            "by_word": F.col("_counted.by_word"),
            "word_chars": F.col("_length") - F.get("_classes", F.lit(list(CLASSES).index("space"))),
            "by_class": F.slice("_classes", 1, len(CLASSES) + 1), "n_symbols": F.get("_classes", F.lit(len(CLASSES) + 1))})
        .drop("_counted", "_classes", "_length"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)


def _distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance between counts and a reference distribution.

    With ``h(x) = x log2 x``, the divergence is 1 plus half the sum of ``h(p) + h(q) - h(p + q)``.
    """
    def h(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))

    own = sum(q * math.log2(q) for q in reference if q > 0)
    shares = let(counts, lambda c: let(F.greatest(_total(c), F.lit(1)), lambda n: F.transform(c, lambda x: x / n)))
    terms = F.zip_with(shares, F.array(*[F.lit(float(q)) for q in reference]), lambda p, q: h(p) - h(p + q))
    divergence = 1 + (F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) + own) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def references(measured: DataFrame, common: dict[str, list[str]]) -> dict[str, tuple[list[float], dict[str, float]]]:
    """By language: shares of the character classes, and of each common word among all words.

    One row a language reaches the driver.
    """
    wanted = vocabulary(common)
    sums = [F.sum(F.get("by_class", F.lit(i))).alias(f"c{i}") for i in range(len(CLASSES) + 1)]
    sums += [F.sum(F.get("by_word", F.lit(i))).alias(f"w{i}") for i in range(len(wanted))]
    found = {}
    for row in measured.where(F.col("lang").isin(list(common))).groupBy("lang").agg(F.sum("n_words").alias("n"), *sums).collect():
        classes = [row[f"c{i}"] for i in range(len(CLASSES) + 1)]
        if row["n"]:
            found[row["lang"]] = ([c / sum(classes) for c in classes],
                                  {w: row[f"w{wanted.index(w)}"] / row["n"] for w in common[row["lang"]]})
    return found


def judge(measured: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """Add ``class_distance``, ``word_distance`` (to the nearest language), ``base_failed`` and ``kept``."""
    distances, wanted = [], vocabulary(common)
    for classes, words in references(measured, common).values():
        own = F.array(*[F.get("by_word", F.lit(wanted.index(w))) for w in words])
        counts = F.concat(own, F.array(F.greatest(F.col("n_words") - _total(own), F.lit(0))))
        distances.append(F.struct(
            _distance(counts, [*words.values(), max(0.0, 1 - sum(words.values()))]).alias("word"),
            _distance(F.col("by_class"), classes).alias("class")))
    unknown = F.struct(F.lit(0.0).alias("word"), F.lit(0.0).alias("class"))
    nearest = F.array_min(F.array(*distances)) if distances else unknown
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    def within(limits: tuple[float, float]) -> Column:
        return (F.col("class_distance") <= limits[0]) & (F.col("word_distance") <= limits[1])

    near = F.when(F.col("n_words") < FULL_WORDS, within(SHORT_LIMITS)).otherwise(within(LIMITS))
    return (measured.withColumn("_near", nearest)
            .withColumns({"class_distance": F.col("_near.class"), "word_distance": F.col("_near.word")})
            .withColumns({"base_failed": failed, "kept": ~failed & near}).drop("_near"))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "lang", "text")
    common = common_words(docs)
    measured = stored(measure(docs, common).drop("text"), "text-measures")
    return judge(measured, common).select("doc_id", *MEASURES, "base_failed", "kept", "class_distance", "word_distance")
