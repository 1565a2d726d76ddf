"""Mix sources to target weights by capped water-filling.

Every source gets its weight's share of the words to take.  A source that
would have to repeat more than ``max_epochs`` times stops there, and what it
cannot supply goes to the others in proportion to their weights, until no
source is above its cap.  A target of 2.3 times a source means two whole
copies of each document and a seeded sample that holds 0.3 of the words.  The
sample is drawn in each size class, largest first; what whole documents of one
class leave of its share goes to the next.

Rows without text have no words and are never taken.  A null source is a
source of its own.  Repeated rows are taken or left together.  An empty table
gives an empty mix.  Further columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.llm.common import WORD, stored
from gridledger.session import table_path

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
#: A source's documents of one size class fall into this many seeded slices; samples are cut between slices.
SLICES = 1 << 12


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source_size`` and ``weight``.

    Sources are filled in the order in which they reach their cap.  While the
    level offered to the next source exceeds its cap, it is capped and the
    level for the rest is raised; the first source that can hold its share
    fixes the level for itself and all after it.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.partitionBy(F.lit(0)).orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = sources.withColumns({"_level": level, "_turn": F.row_number().over(order)})
    holds = F.when(F.col("_level") * F.col("weight") <= cap, F.struct("_turn", "_level"))
    return (levels.withColumn("_final", F.min(holds).over(everything))
            .withColumn("target", F.when(F.col("_turn") < F.col("_final._turn"), cap)
                        .otherwise(F.coalesce(F.least(F.col("_final._level") * F.col("weight"), cap), cap)))
            .drop("_level", "_turn", "_final"))


def repeating_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Give sources, by name with null last, the listed weights in turn."""
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                              turn % len(weights)))


def sample_slices(source: pd.DataFrame) -> pd.DataFrame:
    """The first slice of each size class that the sample leaves out.

    ``source`` has one row for each class and slice of one source.  A class gets its part of the words
    to take and what larger classes left over.  At the end one more slice is taken if that comes closer.
    """
    wanted = source["_part"].iloc[0] / max(source["words"].sum(), 1)
    left, cuts, after = 0.0, {}, {}
    for size, rows in sorted(source.groupby("_class"), key=lambda pair: -pair[0]):
        rows = rows.sort_values("_slice")
        sums = np.concatenate([[0], rows["words"].cumsum()])
        left += wanted * sums[-1]
        taken = int(np.searchsorted(sums, left + 1e-6, "right")) - 1
        left -= sums[taken]
        edges = [*rows["_slice"], SLICES]
        cuts[size] = edges[taken]
        if taken < len(rows):
            after[size] = (abs(sums[taken + 1] - sums[taken] - left), edges[taken + 1])
    closest = min(after, key=lambda size: after[size][0], default=None)
    if closest is not None and after[closest][0] < left:
        cuts[closest] = after[closest][1]
    same = source[["source", "source_size", "target", "_whole"]].head(1)
    return same.loc[same.index.repeat(len(cuts))].assign(_c=list(cuts), _cut=list(cuts.values())).rename(columns={"source": "_s"})


def plan_copies(rows: DataFrame, weights: Sequence[float] = WEIGHTS,
                max_epochs: float = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """Decide how many copies of each row the mix takes.

    ``rows`` holds ``doc_id``, ``source`` and ``size``; the result adds
    ``source_size``, ``target`` and ``copies``.  The fractional part takes the
    first slices of each size class in seeded order (see ``sample_slices``).
    """
    rows = rows.withColumns({"_slice": F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(SLICES)),
                             "_class": F.length(F.bin("size"))})
    slices = stored(rows.groupBy("source", "_class", "_slice").agg(F.sum("size").alias("words")), "mix-slices")
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = water_fill(repeating_weights(sources, weights), max_epochs).withColumns({
        "_whole": F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                          .otherwise(F.lit(0.0)) + F.lit(1e-12)),
    }).withColumn("_part", F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0)))
    cuts = (slices.withColumnRenamed("source", "_s").join(targets, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .groupBy("source").applyInPandas(sample_slices, "_s string, source_size long, target double, _whole long, _c int, _cut long"))
    copies = F.col("_whole") + (F.col("_slice") < F.col("_cut")).cast("long")
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c")))
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(0)).cast("int"))
            .drop("_s", "_c", "_class", "_slice", "_whole", "_cut"))


def word_count() -> Column:
    """The number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
        seed: int = 7) -> DataFrame:
    """The mixed documents themselves: each row as often as its source's target asks."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size"))
    return (plan_copies(rows, weights, max_epochs, seed)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when all sources are mixed to their weights."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    return plan_copies(sizes).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"))
