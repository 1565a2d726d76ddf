"""Monthly totals that count each series-day once, at its latest extracted value.

A series-day's state is its latest value, with the run, page and amount that
decide which value is latest, and sums over all its records.  States of two sets
of records merge into that of both, so the state can be kept as a table.  Totals
are sums over states.  When new records arrive, the totals of the series-days
they touch are taken back and their new ones added; no other day is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import month_of
from gridledger.operators.extractions import keyed
from gridledger.schemas import SERIES_DAY_KEY

GROUP = ["month", "respondent_code", "fuel_type_code", "timezone"]
_SUMS = ["amount", "amounts", "plain", "plains", "series_days", "records"]


def series_days(records: DataFrame) -> DataFrame:
    """State of each series-day; records without a full key or a run are left out."""
    # Dealt out by key first, the records are sorted once for the latest value, in shares.
    rows = keyed(records).where(F.col("run_ts").isNotNull()).repartition(*SERIES_DAY_KEY)
    return rows.groupBy(*SERIES_DAY_KEY).agg(
        F.max(F.struct("run_ts", "page", "amount_generated")).alias("latest"),
        F.coalesce(F.sum("amount_generated"), F.lit(0)).alias("plain"),
        F.count("amount_generated").alias("plains"), F.count("*").alias("records"))


def merge_states(known: DataFrame, new: DataFrame) -> DataFrame:
    """State of each series-day after both sets of records."""
    return known.unionByName(new).groupBy(*SERIES_DAY_KEY).agg(
        F.max("latest").alias("latest"), *[F.sum(c).alias(c) for c in ("plain", "plains", "records")])


def month_sums(states: DataFrame) -> DataFrame:
    """Sums and counts of each group of series-days; they can be added and taken back."""
    value = F.col("latest.amount_generated")
    return states.groupBy(month_of(F.col("period")).alias("month"), *GROUP[1:]).agg(
        F.coalesce(F.sum(value), F.lit(0)).alias("amount"), F.count(value).alias("amounts"), F.sum("plain").alias("plain"),
        F.sum("plains").alias("plains"), F.count("*").alias("series_days"), F.sum("records").alias("records"))


def restate(sums: DataFrame, known: DataFrame, new: DataFrame) -> DataFrame:
    """``sums`` after the ``new`` states joined the ``known`` ones that the sums were made of."""
    before = known.join(new.select(*SERIES_DAY_KEY), SERIES_DAY_KEY, "left_semi")
    back = month_sums(before).select(*GROUP, *[(-F.col(c)).alias(c) for c in _SUMS])
    return (sums.unionByName(back).unionByName(month_sums(merge_states(before, new)))
            .groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in _SUMS]))


def restated_totals(sums: DataFrame) -> DataFrame:
    """Totals next to the plain ones that count re-extractions again; NULL where all amounts are."""
    return sums.select(*GROUP, F.when(F.col("amounts") > 0, F.col("amount")).alias("amount_generated"),
                       F.when(F.col("plains") > 0, F.col("plain")).alias("plain_amount"), "series_days", "records")


def total_vintages(records: DataFrame) -> DataFrame:
    """What each total was known to be at the end of every month in which its group was extracted.

    A later run always wins, so a vintage changes a series-day's value by the difference to the last
    one; running sums of these changes give the totals.
    """
    vintage = month_of(F.to_date("run_ts")).alias("vintage")
    values = keyed(records).where(F.col("run_ts").isNotNull()).groupBy(*SERIES_DAY_KEY, vintage).agg(
        F.max(F.struct("run_ts", "page", "amount_generated"))["amount_generated"].alias("now"))
    day = Window.partitionBy(*SERIES_DAY_KEY).orderBy("vintage")
    values = values.withColumns({"before": F.lag("now").over(day), "turn": F.row_number().over(day)})
    changes = values.groupBy(month_of(F.col("period")).alias("month"), *GROUP[1:], "vintage").agg(
        F.sum(F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("amount"),
        (F.count("now") - F.count("before")).alias("amounts"), F.count_if(F.col("turn") == 1).alias("days"))
    group = Window.partitionBy(*GROUP).orderBy("vintage")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    known = changes.select(*GROUP, "vintage", F.when(F.sum("amounts").over(so_far) > 0, F.sum("amount").over(so_far))
                           .alias("amount_generated"), F.sum("days").over(so_far).alias("series_days"))
    return known.select(*GROUP, "vintage", "amount_generated", F.lag("amount_generated").over(group).alias("previous_amount"),
                        "series_days")
