"""Series-days across extractions: duplicates, the latest value, revisions,
lateness and request coverage, all from typed staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import month_of
from gridledger.schemas import SERIES_DAY_KEY

# Order that picks the winning record of a series-day: latest run first, then
# the later page, document and record position.
WINNER_ORDER = ["run_ts", "page", "doc_index", "record_index"]
UPSERT_COLUMNS = SERIES_DAY_KEY + ["fuel_type_name", "respondent_name", "timezone_description",
                                   "amount_generated", "units", "run_ts"]
UPSERT_STATE_COLUMNS = UPSERT_COLUMNS + ["page", "doc_index", "record_index"]


def keyed(records: DataFrame) -> DataFrame:
    """Records whose natural key (period, respondent, fuel, time zone) is complete."""
    cond = F.lit(True)
    for k in SERIES_DAY_KEY:
        cond = cond & F.col(k).isNotNull()
    return records.where(cond)


def duplicate_extractions(records: DataFrame) -> DataFrame:
    """Series-days delivered by two or more files, and whether their values agree.

    The records are dealt out by key once.  All counts of a key are then made in
    one place, so the stage is parsed and shuffled only once.  A key's sets hold
    one entry for each file that delivers it at most.
    """
    rows = keyed(records).select(*SERIES_DAY_KEY, "file_name", "run_ts", "amount_generated").repartition(*SERIES_DAY_KEY)
    return rows.groupBy(*SERIES_DAY_KEY).agg(
        F.size(F.collect_set("file_name")).alias("files"),
        F.size(F.collect_set("run_ts")).alias("runs"),
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.size(F.collect_set("amount_generated")).alias("distinct_amounts"),
        F.min("amount_generated").alias("min_amount"),
        F.max("amount_generated").alias("max_amount")).where(F.col("files") >= 2)


def latest_values(records: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """The winning record per natural key (or per ``group_by``, which holds that key), taken whole.

    Whole records can't be aggregated without sorting them.  They are dealt out by
    key first, so that a task sorts its share of the keys and not all that its
    part of the stage holds.
    """
    group_by = group_by or SERIES_DAY_KEY
    rows = keyed(records).where(F.col("run_ts").isNotNull()).repartition(*SERIES_DAY_KEY)
    payload = [c for c in UPSERT_STATE_COLUMNS if c not in group_by]
    best = rows.groupBy(*group_by).agg(F.max_by(
        F.struct(*payload), F.struct(*WINNER_ORDER)).alias("_w"))
    return best.select(*group_by, *[F.col(f"_w.{c}").alias(c) for c in payload])


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: new keys are inserted, a key is replaced only by a later
    extraction; merging the same records again changes nothing."""
    both = current.select(*UPSERT_STATE_COLUMNS).unionByName(incoming.select(*UPSERT_STATE_COLUMNS))
    return latest_values(both)


def value_revisions(records: DataFrame) -> DataFrame:
    """Each run whose value of a series-day differs from the previous run's."""
    per_run = latest_values(records, SERIES_DAY_KEY + ["run_ts"])
    w = Window.partitionBy(*SERIES_DAY_KEY).orderBy("run_ts")
    seq = per_run.select(*SERIES_DAY_KEY, "run_ts", "amount_generated",
                         F.lag("run_ts").over(w).alias("previous_run_ts"),
                         F.lag("amount_generated").over(w).alias("previous_amount"))
    changed = ~F.col("amount_generated").eqNullSafe(F.col("previous_amount"))
    return seq.where(F.col("previous_run_ts").isNotNull() & changed)


def late_arriving_records(records: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per month of generation, records landed more than a week after their day."""
    rows = records.where(F.col("period").isNotNull() & F.col("run_ts").isNotNull())
    lag = F.datediff(F.to_date("run_ts"), F.col("period"))
    late = rows.withColumn("lag_days", lag).where(F.col("lag_days") > late_after_days)
    return late.groupBy(month_of(F.col("period")).alias("month")).agg(
        F.count(F.lit(1)).alias("late_records"), F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_distinct("file_name").alias("files"))


def request_coverage(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Per logged request: requested days, days delivered in scope, records and
    records outside the request.  Records are first reduced to counts per
    (run, day, respondent), so the join with the log stays small."""
    counts = records.groupBy("run_ts", "period", "respondent_code").agg(
        F.count(F.lit(1)).alias("n"))
    req = requests.select("request_id", "run_ts", F.to_date("start_day").alias("_start"),
                          F.to_date("end_day").alias("_end"), "respondents")
    joined = req.join(counts, "run_ts", "left")
    in_scope = (F.col("period").between(F.col("_start"), F.col("_end"))
                & F.coalesce(F.array_contains("respondents", F.col("respondent_code")), F.lit(False)))
    in_scope = F.coalesce(in_scope, F.lit(False))
    agg = joined.groupBy("request_id", "_start", "_end").agg(
        F.count_distinct(F.when(in_scope, F.col("period"))).cast("int").alias("delivered_days"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(~in_scope, F.col("n"))), F.lit(0)).cast("bigint").alias("out_of_scope"))
    days = F.when(F.col("_end") < F.col("_start"), 0).otherwise(
        F.datediff("_end", "_start") + 1).cast("int")
    return agg.select("request_id", days.alias("requested_days"), "delivered_days", "records",
                      "out_of_scope")
