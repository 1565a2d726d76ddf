"""Approximate aggregates: cheap enough for the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import month_of


def approx_distinct_series_per_month(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (respondent, fuel, time zone) per month.

    With ``rsd`` 0.01 the estimate's standard error is about 1%; sketches are
    built map-side and merged, so no task sees more than one sketch per month.
    """
    rows = facts.where(F.col("period").isNotNull() & F.col("respondent_code").isNotNull()
                       & F.col("fuel_type_code").isNotNull() & F.col("timezone").isNotNull())
    series = F.struct("respondent_code", "fuel_type_code", "timezone")
    return rows.groupBy(month_of(F.col("period")).alias("month")).agg(
        F.approx_count_distinct(series, rsd).cast("double").alias("series_estimate"))


def approx_daily_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of amounts per fuel.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per fuel; its
    rank error is at most ``rows / accuracy``, and groups smaller than the
    summary's capacity are answered exactly.
    """
    rows = facts.where(F.col("fuel_type_code").isNotNull() & F.col("amount_generated").isNotNull())
    q = F.percentile_approx("amount_generated", [0.5, 0.95], accuracy)
    return rows.groupBy("fuel_type_code").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")) \
        .select("fuel_type_code", "rows", F.col("_q")[0].cast("bigint").alias("p50"),
                F.col("_q")[1].cast("bigint").alias("p95"))
