"""One clean daily table over the fact history and all held documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.operators.extractions import keyed
from gridledger.operators.restated import series_days
from gridledger.schemas import SERIES_DAY_KEY

UNIFIED_COLUMNS = [*SERIES_DAY_KEY, "respondent_name", "fuel_type_name", "amount_generated", "source"]


def _first(counted: DataFrame, key: str, name: str, *order: Column) -> DataFrame:
    """The first name of each key by the order, then by code points."""
    best = F.min_by(F.col(name), F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], F.col(name)))
    return counted.groupBy(key).agg(best.alias(name))


def current_names(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One name per respondent code (the most frequent of its latest day) and per fuel code (the most frequent)."""
    def counts(code: str, name: str, *more: str) -> DataFrame:
        return (rows.select(code, *more, F.btrim(name).alias(name)).where(F.col(name).isNotNull())
                .groupBy(code, *more, name).agg(F.count("*").alias("n")))

    respondents = _first(counts("respondent_code", "respondent_name", "period"), "respondent_code", "respondent_name",
                         -F.unix_date("period"), -F.col("n"))
    return respondents, _first(counts("fuel_type_code", "fuel_type_name"), "fuel_type_code", "fuel_type_name", -F.col("n"))


def lower_median(rows: DataFrame) -> DataFrame:
    """The lower median of each series-day's amounts, repeats counted; NULL without any."""
    counted = rows.groupBy(*SERIES_DAY_KEY, "amount_generated").agg(F.count("*").alias("n"))
    # One entry for each distinct amount of a day, however often it is repeated.
    pairs = F.sort_array(F.collect_list(F.when(F.col("amount_generated").isNotNull(), F.struct("amount_generated", "n"))))
    step = F.aggregate("pairs", F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("bigint").alias("middle")),
                       lambda s, p: F.struct((s["seen"] + p["n"]).alias("seen"), F.coalesce(
                           s["middle"], F.when(2 * (s["seen"] + p["n"]) >= F.col("total"), p["amount_generated"])).alias("middle")))
    return (counted.groupBy(*SERIES_DAY_KEY)
            .agg(pairs.alias("pairs"), F.sum(F.when(F.col("amount_generated").isNotNull(), F.col("n"))).alias("total"))
            .select(*SERIES_DAY_KEY, step["middle"].alias("amount_generated")))


def unified_days(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Each series-day once: at its latest extracted value, or the history's median where no document holds it."""
    history, records = keyed(facts), keyed(records).where(F.col("run_ts").isNotNull())
    days = series_days(records).select(*SERIES_DAY_KEY, F.col("latest.amount_generated").alias("_new"), F.lit(True).alias("_held"))
    both = days.join(lower_median(history), SERIES_DAY_KEY, "full_outer")
    held = F.col("_held").isNotNull()
    both = both.select(*SERIES_DAY_KEY, F.when(held, F.col("_new")).otherwise(F.col("amount_generated")).alias("amount_generated"),
                       F.when(held, "documents").otherwise("history").alias("source"))
    names = ["period", "respondent_code", "respondent_name", "fuel_type_code", "fuel_type_name"]
    respondents, fuels = current_names(records.select(*names).unionByName(history.select(*names)))
    return both.join(respondents, "respondent_code", "left").join(fuels, "fuel_type_code", "left").select(*UNIFIED_COLUMNS)


def feed_differences(held: DataFrame, feed: DataFrame) -> DataFrame:
    """Series-days that the feed answers and the daily table lacks ('missing') or has at another amount ('revised').

    ``feed`` has typed records with the ``run_ts``, ``request_id``, ``page_no`` and ``position`` that rank them.
    """
    latest = keyed(feed).groupBy(*SERIES_DAY_KEY).agg(F.max_by(
        F.struct("amount_generated", "respondent_name", "fuel_type_name"),
        F.struct("run_ts", "request_id", "page_no", "position")).alias("_feed"))
    both = latest.join(held.select(*SERIES_DAY_KEY, F.col("amount_generated").alias("held_amount"), F.lit(True).alias("_held")),
                       SERIES_DAY_KEY, "left")
    amount = F.col("_feed.amount_generated")
    return both.where(F.col("_held").isNull() | ~amount.eqNullSafe(F.col("held_amount"))).select(
        *SERIES_DAY_KEY, F.when(F.col("_held").isNull(), "missing").otherwise("revised").alias("change"), "held_amount",
        amount.alias("feed_amount"), "_feed.respondent_name", "_feed.fuel_type_name")


def apply_differences(held: DataFrame, changes: DataFrame) -> DataFrame:
    """The daily table with the feed's values in place; a new series-day takes the names of its record."""
    changed = changes.select(*SERIES_DAY_KEY, F.struct("feed_amount", "respondent_name", "fuel_type_name").alias("_new"))
    new = F.col("_new").isNotNull()
    return held.join(changed, SERIES_DAY_KEY, "full_outer").select(
        *SERIES_DAY_KEY, *[F.coalesce(held[c], F.btrim(F.col("_new")[c])).alias(c) for c in ("respondent_name", "fuel_type_name")],
        F.when(new, F.col("_new.feed_amount")).otherwise(held["amount_generated"]).alias("amount_generated"),
        F.when(new, "feed").otherwise(held["source"]).alias("source"))
