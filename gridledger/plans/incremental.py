"""Incremental jobs over a folder of tables.

The folder's ``landed_pages`` is the stage, ``raw_docs`` the raw table loaded
so far and ``generation_facts`` the fact table so far.  They are adopted as
read-only history; everything the jobs write goes to a fresh folder under the
session's shared folder, and each job returns the table it wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.dates import month_of
from gridledger.operators.facts import RAW_FACTS_SQL, raw_to_facts
from gridledger.operators.monthly import monthly_generation
from gridledger.plans import inputs
from gridledger.plans.extract import land_recorded
from gridledger.schemas import FACT_COLUMNS, FACT_SCHEMA, MONTHLY_KEYS, RAW_SCHEMA
from gridledger.session import fresh_dir, table_path
from gridledger.schemas import FETCH_ATTEMPT_SCHEMA
from gridledger.sources.stage import stream_stage_table
from gridledger.sources.tables import read_batches, stream_parquet
from gridledger.streaming import monitors, upsert
from gridledger.streaming import pipeline as P
from gridledger.streaming.common import stream_tables


_MONTHLY_OF = """
SELECT CAST(date_trunc('month', period) AS DATE) AS month,
       fuel_type_code, fuel_type_name, respondent_code, respondent_name, units,
       CAST(sum(amount_generated) AS BIGINT) AS amount_generated
FROM {facts} GROUP BY ALL
"""

_NEW_FACTS = "(" + RAW_FACTS_SQL + ")"
_ALL_FACTS = f"(SELECT * FROM generation_facts UNION ALL SELECT * FROM {_NEW_FACTS})"

# DuckDB statements of what the refresh jobs return.
REFRESH_TABLES_SQL = _MONTHLY_OF.format(facts=_ALL_FACTS)

TOUCHED_MONTHS_SQL = f"""
SELECT * FROM ({REFRESH_TABLES_SQL}) m
WHERE coalesce(m.month, DATE '0001-01-01') IN (
  SELECT DISTINCT coalesce(CAST(date_trunc('month', period) AS DATE), DATE '0001-01-01')
  FROM {_NEW_FACTS})
"""

MONTHLY_REFRESH_DELTA_SQL = f"""
WITH b AS ({_MONTHLY_OF.format(facts="generation_facts")}),
     a AS ({REFRESH_TABLES_SQL})
SELECT a.month, a.fuel_type_code, a.fuel_type_name, a.respondent_code, a.respondent_name, a.units,
       b.amount_generated AS before_amount, a.amount_generated AS after_amount,
       b.present IS NULL AS is_new
FROM (SELECT *, true AS present FROM b) b
RIGHT JOIN a ON a.month IS NOT DISTINCT FROM b.month
  AND a.fuel_type_code IS NOT DISTINCT FROM b.fuel_type_code
  AND a.fuel_type_name IS NOT DISTINCT FROM b.fuel_type_name
  AND a.respondent_code IS NOT DISTINCT FROM b.respondent_code
  AND a.respondent_name IS NOT DISTINCT FROM b.respondent_name
  AND a.units IS NOT DISTINCT FROM b.units
WHERE b.present IS NULL OR b.amount_generated IS DISTINCT FROM a.amount_generated
"""

CONSUME_RAW_SQL = RAW_FACTS_SQL

STREAMING_MONTHLY_TOTALS_SQL = _MONTHLY_OF.format(facts=_NEW_FACTS)


def pipeline_tables(spark: SparkSession, tables_dir: str, label: str, *, raw_history=True,
                    fact_history=True) -> P.PipelineTables:
    work = fresh_dir(spark, label)
    return P.PipelineTables(
        stage=table_path(tables_dir, inputs.STAGE), raw=f"{work}/raw", facts=f"{work}/facts",
        monthly=f"{work}/monthly", work=work,
        raw_history=[table_path(tables_dir, inputs.RAW)] if raw_history else [],
        fact_history=[table_path(tables_dir, inputs.FACTS)] if fact_history else [])


def ingest_new_stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the load appends: staged files whose name is not yet in raw."""
    t = pipeline_tables(spark, tables_dir, "ingest", fact_history=False)
    P.ingest_new_files(spark, t)
    return read_batches(spark, t.raw, RAW_SCHEMA).select("json_data", "file_name")


def consume_raw_into_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts the consumer appends from every unconsumed raw row."""
    t = pipeline_tables(spark, tables_dir, "consume", fact_history=False)
    P.consume_new_rows(spark, t)
    return read_batches(spark, t.facts, FACT_SCHEMA).select(*FACT_COLUMNS)


def refresh_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly table after the refresh routine (facts so far plus new facts)."""
    t = pipeline_tables(spark, tables_dir, "refresh")
    P.refresh(spark, t)
    return P.read_monthly(spark, t)


def daily_load_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly table after the daily load, consume and refresh."""
    t = pipeline_tables(spark, tables_dir, "daily")
    P.run_pipeline(spark, t)
    return P.read_monthly(spark, t)


def extract_load_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly table after the whole daily run: fetch the logged requests, land, load, consume and refresh.

    The fetched pages are a stage of their own and are loaded first.  As a name is loaded once, they
    take the place of staged files of their names; a page that failed leaves the staged one.
    """
    t = pipeline_tables(spark, tables_dir, "whole-run")
    land_recorded(spark, inputs.requests(spark, tables_dir), inputs.responses(spark, tables_dir), f"{t.work}/feed")
    P.ingest_new_files(spark, replace(t, stage=f"{t.work}/feed/stage", stage_format="files", source="feed"))
    P.run_pipeline(spark, t)
    return P.read_monthly(spark, t)


def touched_months_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows of the months the new facts touch, after a partial refresh."""
    t = pipeline_tables(spark, tables_dir, "touched")
    P.rebuild_monthly_table(spark, t, force=True)
    months = P.refresh_touched_months(spark, t)
    return P.read_monthly(spark, t).where(P.month_filter(F.col("month"), months))


def monthly_refresh_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly groups whose total a refresh changes.

    Only months that new facts touch can change, so both sides are computed
    over those months alone: the old facts are semi-joined with the new
    facts' months first.
    """
    old = inputs.facts(spark, tables_dir)
    new = raw_to_facts(inputs.raw(spark, tables_dir))
    touched = new.select(month_of(F.col("period")).alias("_t")).distinct()
    kept = (old.withColumn("_m", month_of(F.col("period")))
            .join(touched, F.col("_m").eqNullSafe(F.col("_t")), "left_semi").drop("_m"))
    before = (monthly_generation(kept).withColumnRenamed("amount_generated", "before_amount")
              .withColumn("_in_before", F.lit(True)))
    after = monthly_generation(kept.unionByName(new)).withColumnRenamed(
        "amount_generated", "after_amount").withColumn("_in_after", F.lit(True))
    for k in MONTHLY_KEYS:
        after = after.withColumnRenamed(k, f"_a_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"_a_{k}")) for k in MONTHLY_KEYS]
    joined = before.join(after, cond, "full_outer")
    in_before = F.coalesce(F.col("_in_before"), F.lit(False))
    in_after = F.coalesce(F.col("_in_after"), F.lit(False))
    differs = (in_before != in_after) | ~F.col("before_amount").eqNullSafe(F.col("after_amount"))
    return joined.where(differs).select(
        *[F.when(in_before, F.col(k)).otherwise(F.col(f"_a_{k}")).alias(k) for k in MONTHLY_KEYS],
        "before_amount", "after_amount", (~in_before).alias("is_new"))


# --- streaming monitors and the deduplicated series-day table ----------------------

def streaming_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running monthly totals over the raw table read as a stream."""
    work = fresh_dir(spark, "monthly-stream")
    raw = stream_tables(spark, [table_path(tables_dir, inputs.RAW)], [], RAW_SCHEMA)
    monitors.stream_monthly_totals(spark, raw, f"{work}/totals", f"{work}/checkpoint")
    return monitors.monthly_totals(spark, f"{work}/totals")


def file_arrival_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrival metrics of staged files, from the stage read as a stream."""
    work = fresh_dir(spark, "arrivals")
    stage = stream_stage_table(spark, table_path(tables_dir, inputs.STAGE))
    monitors.stream_file_arrivals(spark, stage, f"{work}/hourly", f"{work}/checkpoint")
    return monitors.file_arrivals(spark, f"{work}/hourly")


def fetch_attempt_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per ten-minute window and status class, from the attempt log as a stream."""
    work = fresh_dir(spark, "attempts")
    attempts = stream_parquet(spark, table_path(tables_dir, inputs.ATTEMPTS), FETCH_ATTEMPT_SCHEMA)
    monitors.stream_attempt_monitor(spark, attempts, f"{work}/windows", f"{work}/checkpoint")
    return monitors.attempt_monitor(spark, f"{work}/windows")


def latest_extraction_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record merged into a fresh deduplicated series-day table."""
    work = fresh_dir(spark, "latest")
    upsert.upsert_stage(spark, inputs.stage(spark, tables_dir), f"{work}/latest",
                        f"{work}/staging")
    return upsert.read_latest(spark, f"{work}/latest")


def streaming_latest_value_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated series-day table kept current from the stage as a stream."""
    work = fresh_dir(spark, "latest-stream")
    stage = stream_stage_table(spark, table_path(tables_dir, inputs.STAGE))
    upsert.stream_upsert(spark, stage, f"{work}/latest", work)
    return upsert.read_latest(spark, f"{work}/latest")
