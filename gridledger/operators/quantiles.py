"""Exact medians with bounded memory per group.

``percentile`` keeps every distinct value of a group in one task, which
grows with the data when one group holds a large share of the rows.  Here
a ``percentile_approx`` sketch per group (bounded by ``accuracy``) brackets
the middle ranks, one counting pass checks that the bracket holds them,
and only the rows inside the bracket are ranked exactly.  The bracket holds
about ``4 / accuracy`` of a group's rows, so no task sees a whole hot
group.  A group whose bracket misses the middle (possible only for tiny
groups) is ranked over its full range.  The result is exact: the middle
value, or the mean of the two middle values for an even count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.fact_quality import null_safe_join


def exact_median(rows: DataFrame, keys: list[str], value: str, out: str = "median",
                 accuracy: int = 10000) -> DataFrame:
    """One row per group of ``keys`` (NULL keys are values) with the exact
    median of its non-null ``value``s (repeats counted) as ``out``."""
    vals = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    eps = 2.0 / accuracy
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_q"))
    bounds = sketch.select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"),
                           F.floor((F.col("_n") + 1) / 2).alias("_k1"),
                           (F.floor(F.col("_n") / 2) + 1).alias("_k2"))
    placed = null_safe_join(vals, bounds, keys)
    checked = placed.groupBy(*keys, "_lo", "_hi", "_k1", "_k2").agg(
        F.sum(F.when(F.col("_v") < F.col("_lo"), 1).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_v").between(F.col("_lo"), F.col("_hi")), 1).otherwise(0)).alias("_in"))
    holds = (F.col("_below") < F.col("_k1")) & (F.col("_below") + F.col("_in") >= F.col("_k2"))
    final = checked.select(
        *keys, F.when(holds, F.col("_lo")).alias("_lo"), F.when(holds, F.col("_hi")).alias("_hi"),
        (F.col("_k1") - F.when(holds, F.col("_below")).otherwise(0)).alias("_r1"),
        (F.col("_k2") - F.when(holds, F.col("_below")).otherwise(0)).alias("_r2"))
    window = null_safe_join(vals, final, keys).where(
        F.col("_lo").isNull() | F.col("_v").between(F.col("_lo"), F.col("_hi")))
    counted = window.groupBy(*keys, "_r1", "_r2", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("_cum", F.sum("_c").over(w)).withColumn("_prev", F.col("_cum") - F.col("_c"))
    hit1 = (F.col("_prev") < F.col("_r1")) & (F.col("_cum") >= F.col("_r1"))
    hit2 = (F.col("_prev") < F.col("_r2")) & (F.col("_cum") >= F.col("_r2"))
    picked = cum.groupBy(*keys).agg(F.max(F.when(hit1, F.col("_v"))).alias("_m1"),
                                    F.max(F.when(hit2, F.col("_v"))).alias("_m2"))
    return picked.select(*keys, ((F.col("_m1").cast("double") + F.col("_m2").cast("double")) / 2)
                         .alias(out))
