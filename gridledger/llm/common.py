"""Helpers shared by the training-data operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.session import fresh_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and a table
    that is used twice is computed once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def digest(*values: Column | str) -> Column:
    """128-bit fingerprint of the values, nulls included, as two longs."""
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    marks = [c.isNull() for c in cols]
    return F.struct(F.xxhash64(*cols, *marks).alias("a"),
                    F.xxhash64(F.lit(1), *cols, *marks).alias("b"))


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``max_rows``.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def seeded_sample(rows: DataFrame, order: Column, size: int, total: int) -> DataFrame:
    """The first ``size`` rows by ``order``, a 64-bit hash of the row.

    ``total`` is about the number of rows.  Only hashes low enough to matter are
    sorted, so what tasks send for the choice does not grow with their number.
    """
    share = min(1.0, 4 * size / max(total, 1))
    return (rows.withColumn("_order", order).where(F.col("_order") <= min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1))
            .orderBy("_order").limit(size).drop("_order"))


def ranked(rows: DataFrame, group: Sequence[str], order: Sequence[str],
           rank: str, total: str, weight: str | None = None) -> DataFrame:
    """Number the rows of each group in order, from 0, however large a group is.

    Rows are range-sorted over the cluster, so a group spans as many tasks as
    it needs; a table with one line per task and group supplies the offsets.
    ``total`` receives the group's row count.  With ``weight``, both are sums
    of that column instead (``rank`` sums the rows before).  Null groups count
    as one group.  ``order`` should tell rows apart; rows equal in it may
    swap places.
    """
    keys = [*group, *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(),
                      "_at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}),
        "ranked")
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    runs = placed.groupBy("_part", *group).agg(size.alias("_size"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_part").alias("_run"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_first",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(whole).alias(total))
    match = F.col("_part") == F.col("_run")
    for i, g in enumerate(group):
        match = match & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    if weight is None:
        inside = F.col("_at") - F.col("_first")
    else:
        own = (Window.partitionBy("_part", *group).orderBy("_at")
               .rowsBetween(Window.unboundedPreceding, -1))
        placed = placed.withColumn("_inside", F.coalesce(F.sum(weight).over(own), F.lit(0)))
        inside = F.col("_inside")
    return placed.join(runs, match).select(
        *[F.col(c) for c in rows.columns], (F.col("_before") + inside).alias(rank), total)
